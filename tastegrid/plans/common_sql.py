"""SQL fragments shared by the `*_sql` modules.

Those modules define each job's expected result in plain DuckDB SQL, over views named after the input
tables. The queries are not designed to scale. The tests use them as a reference for the Spark jobs.
"""


def draw(*parts: str) -> str:
    """Return the SQL equivalent of `tastegrid.functions.draws.hash_uniform`."""
    return f"(CAST('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8) AS BIGINT) / 4294967296)"


def _valid_factors_sql(table: str) -> str:
    return f"""SELECT id, features FROM {table}
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10"""


IS_VALID_RATING = "user_id > 0 AND item_id > 0 AND isfinite(rating)"
IS_TRAIN = draw("'split:42'", "user_id", "item_id") + " < 0.7"
UNTRAINED_PREDICTION = "list_sum(list_transform(range(20), lambda k: {} * {}))".format(
    draw("'P:42'", "user_id", "k"), draw("'Q:42'", "item_id", "k")
)

PROFILE_COLUMNS = """count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    max(user_id) AS max_user_id, max(item_id) AS max_item_id,
    100 * count(*) / (max(user_id)::DOUBLE * max(item_id)) AS density_pct"""

# Common table expressions.
VALID_RATINGS_CTE = f"used AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"
SPLIT_CTE = (
    f"{VALID_RATINGS_CTE}, split AS (SELECT *, {IS_TRAIN} AS is_train FROM used)"
)
EVENTS_CTE = (
    f"used_events AS (SELECT DISTINCT * FROM rating_events WHERE {IS_VALID_RATING})"
)
MODEL_CTE = f"""users AS MATERIALIZED ({_valid_factors_sql("user_factors")}),
items AS MATERIALIZED ({_valid_factors_sql("item_factors")})"""
SCORED_CTE = f"""{VALID_RATINGS_CTE}, {MODEL_CTE},
attempted AS (
    SELECT used.*, users.features AS p, items.features AS q, list_dot_product(p, q) AS prediction,
        rating - prediction AS e
    FROM used LEFT JOIN users ON users.id = user_id LEFT JOIN items ON items.id = item_id),
scored AS (SELECT * FROM attempted WHERE prediction IS NOT NULL)"""
LINES_CTE = r"""fields AS (
    SELECT line_text, list_transform(string_split(line_text, '::'), lambda x: trim(x, ' ' || chr(9))) AS f
    FROM rating_lines),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '\+?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '\+?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
    FROM fields),
checked AS (
    SELECT user_id, item_id, rating, CASE
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN len(f) < 3 THEN 'too_few_fields'
        WHEN (user_id > 0) IS NOT TRUE THEN 'bad_user_id'
        WHEN (item_id > 0) IS NOT TRUE THEN 'bad_item_id'
        WHEN isfinite(rating) IS NOT TRUE THEN 'bad_rating'
        ELSE 'valid' END AS verdict
    FROM typed),
loaded AS (SELECT user_id, item_id, rating FROM checked WHERE verdict = 'valid')"""
