"""DuckDB reference queries for the jobs in `loading`."""

from tastegrid.plans.common_sql import (
    EVENTS_CTE,
    LINES_CTE,
    PROFILE_COLUMNS,
    VALID_RATINGS_CTE,
)

VALID_LINES = f"WITH {LINES_CTE} SELECT * FROM loaded"

LINES_PER_VERDICT = f"WITH {LINES_CTE} SELECT verdict, count(*) AS n_lines FROM checked GROUP BY verdict"

FILE_PROFILE = f"WITH {LINES_CTE} SELECT {PROFILE_COLUMNS} FROM loaded"

CURRENT_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {EVENTS_CTE}
SELECT user_id, item_id, rating, rated_at, event_id
FROM (SELECT * FROM used UNION ALL BY NAME SELECT * FROM used_events)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""
