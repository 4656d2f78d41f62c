"""DuckDB reference queries for the jobs in `exploring`."""

from tastegrid.plans.common_sql import (
    PROFILE_COLUMNS,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
    draw,
)

HISTORY_PROFILE = f"WITH {VALID_RATINGS_CTE} SELECT {PROFILE_COLUMNS} FROM used"

ACTIVITY_HISTOGRAM = f"""
WITH {VALID_RATINGS_CTE},
per_id AS (
    SELECT 'user' AS side, count(*) AS n_ratings FROM used GROUP BY user_id
    UNION ALL SELECT 'item', count(*) FROM used GROUP BY item_id)
SELECT side, n_ratings, count(*) AS n_ids,
    sum(sum(n_ratings)) OVER (PARTITION BY side ORDER BY n_ratings DESC)
        / (SELECT count(*) FROM used) AS share_at_least
FROM per_id GROUP BY side, n_ratings
"""

DUPLICATE_PAIRS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, item_id, count(*) AS n_ratings, count(DISTINCT rating) AS n_values,
    min(rating) AS min_rating, max(rating) AS max_rating, sum(rating) AS sum_rating
FROM used GROUP BY user_id, item_id HAVING count(*) > 1
"""

RANDOM_SPLIT = f"""
WITH {SPLIT_CTE}
SELECT user_id, item_id, rating, IF(is_train, 'train', 'test') AS split FROM split
"""

SPLIT_COVERAGE = f"""
WITH {SPLIT_CTE},
flagged AS (
    SELECT *, NOT bool_or(is_train) OVER (PARTITION BY user_id) AS cold_user,
        NOT bool_or(is_train) OVER (PARTITION BY item_id) AS cold_item
    FROM split)
SELECT IF(is_train, 'train', 'test') AS split, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_item) AS n_cold_item,
    count(*) FILTER (NOT cold_user AND NOT cold_item) AS n_scorable
FROM flagged GROUP BY is_train
"""

MATRIX_CELLS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id - 1 AS row_idx, item_id - 1 AS col_idx, sum(rating) AS value
FROM used GROUP BY user_id, item_id HAVING sum(rating) <> 0
"""

TRAINING_MATRIX_SHAPE = f"""
WITH {SPLIT_CTE},
cells AS (SELECT user_id, item_id, sum(rating) AS value FROM split WHERE is_train GROUP BY user_id, item_id)
SELECT max(user_id) AS n_rows, max(item_id) AS n_cols, count(*) AS n_cells,
    count(*) FILTER (value <> 0) AS nnz
FROM cells
"""

SPARSE_ROWS = f"""
SELECT row_idx, (sum(count(*)) OVER (ORDER BY row_idx) - count(*))::BIGINT AS row_start, count(*) AS nnz,
    list(col_idx ORDER BY col_idx) AS col_indices, list(value ORDER BY col_idx) AS cell_values
FROM ({MATRIX_CELLS}) GROUP BY row_idx
"""

INITIAL_COMPONENTS = f"""
WITH {VALID_RATINGS_CTE},
ids AS (
    SELECT 'user' AS side, 'P:42' AS prefix, user_id AS id FROM used
    UNION SELECT 'item', 'Q:42', item_id FROM used)
SELECT side, id, k::INT AS k, {draw("prefix", "id", "k")} AS value
FROM (SELECT *, unnest(range(20)) AS k FROM ids)
"""
