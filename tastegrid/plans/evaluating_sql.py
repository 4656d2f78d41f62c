"""DuckDB reference queries for the jobs in `evaluating`."""

from tastegrid.plans.common_sql import MODEL_CTE, SCORED_CTE, VALID_RATINGS_CTE

VECTOR_AUDIT = f"""
WITH {VALID_RATINGS_CTE},
rated AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM used GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*) FROM used GROUP BY item_id),
kept AS (
    SELECT 'user' AS side, id, features, true AS has_row FROM user_factors
    UNION ALL SELECT 'item', id, features, true FROM item_factors)
SELECT side, CASE
        WHEN has_row IS NULL THEN 'absent'
        WHEN features IS NULL THEN 'null_vector'
        WHEN len(features) <> 10 THEN 'wrong_rank'
        WHEN len(list_filter(features, lambda x: isfinite(x))) < 10 THEN 'not_finite'
        WHEN n IS NULL THEN 'unrated'
        ELSE 'ok' END AS status,
    count(*) AS n_ids, coalesce(sum(n), 0)::BIGINT AS n_ratings
FROM rated FULL JOIN kept USING (side, id) GROUP BY ALL
"""

REQUESTS_WITH_STATUS = f"""
WITH {MODEL_CTE}
SELECT request_id, user_id, item_id, CASE
        WHEN users.id IS NULL AND items.id IS NULL THEN 'neither'
        WHEN users.id IS NULL THEN 'no_user'
        WHEN items.id IS NULL THEN 'no_item'
        ELSE 'scored' END AS status,
    list_dot_product(users.features, items.features) AS prediction
FROM score_requests LEFT JOIN users ON users.id = user_id LEFT JOIN items ON items.id = item_id
"""

MODEL_ERROR = f"""
WITH {SCORED_CTE}
SELECT count(*) AS n_ratings, count(e) AS n_scored, avg(e * e) AS mse FROM attempted
"""

ERROR_PER_ITEM = f"""
WITH {SCORED_CTE}
SELECT item_id, count(*) AS n_scored, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
    avg(prediction) AS mean_prediction, avg(e * e) AS mse
FROM scored GROUP BY item_id
"""

ERROR_PER_ACTIVITY_BAND = f"""
WITH {SCORED_CTE},
banded AS (SELECT *, pow(2, floor(log2(count(*) OVER (PARTITION BY user_id)))) AS band FROM attempted)
SELECT band::BIGINT AS activity_band, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings,
    count(e) AS n_scored, avg(e * e) AS mse
FROM banded GROUP BY band
"""

ERROR_PER_HALF_STAR = f"""
WITH {SCORED_CTE}
SELECT floor(2 * prediction)::BIGINT AS half_star_bin, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, avg(e * e) AS mse
FROM scored GROUP BY ALL
"""

REGULARISED_LOSS = f"""
WITH {SCORED_CTE}
SELECT count(*) AS n_scored, sum(e * e) AS sse,
    sum(0.05 * (list_dot_product(p, p) + list_dot_product(q, q))) AS penalty, sse + penalty AS objective
FROM scored
"""

LOSS_GRADIENT = f"""
WITH {SCORED_CTE},
terms AS (SELECT user_id, item_id, e, unnest(range(10)) AS k, unnest(p) AS p, unnest(q) AS q FROM scored)
SELECT 'user' AS side, user_id AS id, k::INT AS k, sum(-2 * e * q + 2 * 0.05 * p) AS gradient
FROM terms GROUP BY user_id, k
UNION ALL
SELECT 'item', item_id, k::INT, sum(-2 * e * p + 2 * 0.05 * q) FROM terms GROUP BY item_id, k
"""

SERVED_PREDICTION_ERROR = f"""
WITH {VALID_RATINGS_CTE}
SELECT model_tag, count(*) AS n_joined, count(DISTINCT (user_id, item_id)) AS n_pairs,
    avg(pow(rating - prediction, 2)) AS mse
FROM used JOIN served_predictions USING (user_id, item_id) WHERE isfinite(prediction) GROUP BY model_tag
"""
