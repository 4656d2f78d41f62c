"""Synthetic input tables for tests, including deliberately corrupted rows and lines."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_PAIR = {"user_id": _ID, "item_id": _ID}
_FACTORS = {"id": _ID, "features": pa.list_(_NUMBER)}
COLUMNS = {
    "ratings": {**_PAIR, "rating": _NUMBER, "rated_at": _TIME},
    "rating_lines": {"line_text": pa.string()},
    "rating_events": {
        "event_id": _ID,
        **_PAIR,
        "rating": _NUMBER,
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "score_requests": {"request_id": _ID, **_PAIR, "requested_at": _TIME},
    "served_predictions": {
        **_PAIR,
        "prediction": _NUMBER,
        "model_tag": pa.string(),
        "served_at": _TIME,
    },
    "user_factors": _FACTORS,
    "item_factors": _FACTORS,
}

LARGEST_ID = 2**63 - 1
USERS = [*range(1, 41), 2**31 - 1, 2**31, 2**32 + 1, LARGEST_ID - 1, LARGEST_ID]
ITEMS = [*range(1, 60, 2), 2**32 + 1, LARGEST_ID]
HOT_USER, HOT_ITEM = 20, 31
# Falls in the DST gap: 02:00-03:00 does not exist on this date in the test time zone.
DST_TRANSITION = datetime(2024, 3, 10, 2, 30)

EXPECTED_PARSE_RESULTS = {
    "1::2::3.5::1000": (1, 2, 3.5),
    "1::3::4": (1, 3, 4.0),
    '2::1::5::1001::extra::"quoted, ünïcode': (2, 1, 5.0),
    "\t2 :: 2 :: 1e0 ::1002": (2, 2, 1.0),
    "+07::0000000000000000000000009::-.5E+1::yesterday": (7, 9, -5.0),
    "3::1::2.:::1003": (3, 1, 2.0),
    "3::2::1e-999": (3, 2, 0.0),
    f"{LARGEST_ID}::{LARGEST_ID}::+0": (LARGEST_ID, LARGEST_ID, 0.0),
    "": "blank",
    " \t ": "blank",
    "\u00a0": "too_few_fields",
    "3::2": "too_few_fields",
    "3,2,4.5,1000": "too_few_fields",
    "UserID::MovieID::Rating::Timestamp": "bad_user_id",
    "::2::3": "bad_user_id",
    "::::": "bad_user_id",
    "0::1::3": "bad_user_id",
    "1.0::2::3": "bad_user_id",
    "1_0::2::3": "bad_user_id",
    '"1"::2::3': "bad_user_id",
    "\u0663::2::3": "bad_user_id",
    "\x0b1::2::3": "bad_user_id",
    "\ufeff1::2::3": "bad_user_id",
    f"{LARGEST_ID + 1}::2::3": "bad_user_id",
    "1:::2::3": "bad_item_id",
    "1::-2::3": "bad_item_id",
    "1::2 2::x": "bad_item_id",
    "1::2::::1005": "bad_rating",
    "1::2::.": "bad_rating",
    "1::2::nan": "bad_rating",
    "1::2::Infinity": "bad_rating",
    "1::2::1e999": "bad_rating",
    "1::2::3,5": "bad_rating",
    "1::2::3d": "bad_rating",
    "1::2::0x1p2": "bad_rating",
    "1::2::3\u2028": "bad_rating",
    "1::2::" + "9" * 30_000 + "x": "bad_rating",
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate skewed data with edge cases in every column. One user and one item each have a third of the rows."""
    rng = random.Random(7)

    def maybe_inject(edge_values: list, default: object) -> object:
        return rng.choice(edge_values) if rng.random() < 0.05 else default

    def sample_pair() -> tuple:
        return tuple(
            maybe_inject(
                [None, 0, -1, rng.randrange(100, 200)],
                rng.choice([hot_id, *rng.sample(ids, 2)]),
            )
            for hot_id, ids in ((HOT_USER, USERS), (HOT_ITEM, ITEMS))
        )

    def sample_rating() -> float | None:
        return maybe_inject(
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.0, 10.0],
            rng.randint(1, 10) / 2,
        )

    def sample_timestamp() -> datetime:
        return DST_TRANSITION + timedelta(
            hours=rng.choice([0, 0.75, 12, 24, 36, -24, -24 * 20])
        )

    def sample_event_time() -> datetime | None:
        return maybe_inject(
            [
                None,
                datetime(1969, 12, 31, 23, 59),
                sample_timestamp() + timedelta(microseconds=1),
            ],
            sample_timestamp(),
        )

    def generate_factors(ids: list[int]) -> list[tuple]:
        vectors = [
            [rng.randint(-4, 12) / 8 for _ in range(10)] for _ in range(len(ids) - 3)
        ]
        base_vector = vectors[0]
        vectors[1:11] = [
            base_vector,
            [2 * value for value in base_vector],
            [0.0] * 10,
            None,
            [],
            base_vector[:5],
            base_vector * 2,
            *(
                [*base_vector[:9], invalid_value]
                for invalid_value in (None, math.nan, -math.inf)
            ),
        ]
        return [
            *zip(ids[3:], vectors),
            (0, base_vector),
            (-1, base_vector),
            (999, base_vector),
            (998, None),
        ]

    ratings = [
        (*sample_pair(), sample_rating(), sample_event_time()) for _ in range(1200)
    ]
    zero_sum_ratings = [
        (user, 301, rating, sample_timestamp())
        for user in range(300, 305)
        for rating in (2.5, -2.5)
    ]
    events = [
        (
            event_id,
            *sample_pair(),
            sample_rating(),
            sample_event_time(),
            sample_timestamp(),
        )
        for event_id in rng.sample(range(9999), 400)
    ]
    predictions = [
        (
            *sample_pair(),
            sample_rating(),
            rng.choice(["als", "ALS", "als "]),
            sample_timestamp(),
        )
        for _ in range(300)
    ]
    lines = [
        *sorted(EXPECTED_PARSE_RESULTS, reverse=True),
        *("::".join(map(str, row[:3])) for row in ratings),
    ]
    return {
        "ratings": ratings + ratings[:60] + zero_sum_ratings,
        "rating_lines": [(line,) for line in lines + lines[:50]],
        "rating_events": events + events[::7],
        "score_requests": [
            (request_id, *sample_pair(), sample_timestamp())
            for request_id in range(300)
        ],
        "served_predictions": predictions + predictions[:30],
        "user_factors": generate_factors(USERS),
        "item_factors": generate_factors(ITEMS),
    }
