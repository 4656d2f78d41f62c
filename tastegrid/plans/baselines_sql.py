"""DuckDB reference queries for the jobs in `baselines`."""

from tastegrid.plans.common_sql import (
    IS_TRAIN,
    LINES_CTE,
    SPLIT_CTE,
    UNTRAINED_PREDICTION,
)

UNTRAINED_ERROR = f"""
WITH {LINES_CTE}, split AS (SELECT *, {IS_TRAIN} AS is_train FROM loaded)
SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test,
    avg(CASE WHEN NOT is_train THEN pow(rating - {UNTRAINED_PREDICTION}, 2) END) AS mse
FROM split
"""

FIRST_UNTRAINED_PREDICTIONS = f"""
WITH {SPLIT_CTE}
SELECT (row_number() OVER (ORDER BY user_id, item_id))::INT AS place, user_id, item_id,
    {UNTRAINED_PREDICTION} AS prediction
FROM (SELECT * FROM split WHERE NOT is_train ORDER BY user_id, item_id LIMIT 10)
"""

MEAN_PREDICTOR_ERRORS = f"""
WITH {SPLIT_CTE},
test AS (
    SELECT rating, avg(rating) FILTER (is_train) OVER () AS global_mean,
        avg(rating) FILTER (is_train) OVER (PARTITION BY user_id) AS user_mean,
        avg(rating) FILTER (is_train) OVER (PARTITION BY item_id) AS item_mean
    FROM split QUALIFY NOT is_train)
SELECT 'global_mean' AS predictor, count(*) AS n_test, 0::BIGINT AS n_fallback,
    avg(pow(rating - global_mean, 2)) AS mse
FROM test
UNION ALL
SELECT 'user_mean', count(*), count(*) - count(user_mean),
    avg(pow(rating - coalesce(user_mean, global_mean), 2))
FROM test
UNION ALL
SELECT 'item_mean', count(*), count(*) - count(item_mean),
    avg(pow(rating - coalesce(item_mean, global_mean), 2))
FROM test
"""
