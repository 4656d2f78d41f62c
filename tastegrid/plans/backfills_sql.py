"""DuckDB reference queries for the output of the jobs in `backfills` after their last batch."""

from tastegrid.plans.common_sql import (
    EVENTS_CTE,
    MODEL_CTE,
    PROFILE_COLUMNS,
    VALID_RATINGS_CTE,
)

CELLS_WITH_EVENTS = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE}
SELECT user_id - 1 AS row_idx, item_id - 1 AS col_idx, sum(rating) AS value
FROM (SELECT * FROM used UNION ALL BY NAME SELECT * FROM used_events)
GROUP BY user_id, item_id HAVING sum(rating) <> 0
"""

EVENT_PROFILE = f"WITH {EVENTS_CTE} SELECT {PROFILE_COLUMNS} FROM used_events"

DAILY_ERROR = f"""
WITH {EVENTS_CTE}, {MODEL_CTE},
errors AS (
    SELECT rated_at, rating - list_dot_product(users.features, items.features) AS e
    FROM used_events LEFT JOIN users ON users.id = user_id LEFT JOIN items ON items.id = item_id)
SELECT rated_at::DATE AS rated_on, count(*) AS n_events, count(e) AS n_scored, avg(e * e) AS mse
FROM errors WHERE rated_at IS NOT NULL GROUP BY ALL
"""

MATCHED_FEEDBACK = f"""
WITH {EVENTS_CTE}
SELECT event_id, model_tag, served_at, rating, prediction, pow(rating - prediction, 2) AS squared_error
FROM used_events JOIN served_predictions USING (user_id, item_id)
WHERE isfinite(prediction) AND rated_at BETWEEN served_at AND served_at + INTERVAL 24 HOURS
"""

SCORED_REQUESTS = f"""
WITH {MODEL_CTE}
SELECT request_id, user_id, item_id, list_dot_product(users.features, items.features) AS prediction
FROM score_requests JOIN users ON users.id = user_id JOIN items ON items.id = item_id
"""
