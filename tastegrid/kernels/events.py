"""Task kernels for online SGD training. See `tastegrid.training.online_sgd` for the overall algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels import ridge
from tastegrid.kernels.arrays import from_matrix, to_matrix
from tastegrid.kernels.descent import SgdSchedule, apply_sgd_updates, schedule_sequence

NO_SLICE = -1
TOLERANCE = 1e-12
# At this cumulative curvature, the start vector has a negligible effect on the end vector.
MAX_CURVATURE = 1e4
USERS_FIRST = [("side", "descending"), ("id", "ascending")]


def run_slice(
    inputs: pa.Table,
    events: pa.Table,
    rank: int,
    sgd_params: tuple[float, float],
    front: int,
) -> pa.Table:
    """Apply a slice's events and return one row per recurring id, keyed by the next `slice` that contains it.

    In an id's first slice at or after `front`, the start vector is exact and `outcome` is the end vector.
    In later slices, a high-frequency id (`is_busy`) emits its end vector, its `start` and the least-squares `sums`
    of the vectors it was paired with. Other ids' updates barely depend on the start, so their outcome is the delta.
    """
    entities, start, end, schedule = _apply_slice_events(
        inputs, events, rank, sgd_params
    )
    has_next = pc.is_valid(entities["next_slice"]).to_numpy()
    is_exact = entities["source"].to_numpy() < front
    has_sums = has_next & ~is_exact & entities["is_busy"].to_numpy()
    groups = np.append(schedule.users, schedule.items)
    counterparts = np.append(schedule.items, schedule.users)
    mask = has_sums[groups]
    groups = (np.cumsum(has_sums) - 1)[groups[mask]]
    ratings = np.tile(schedule.ratings, 2)[mask]
    with np.errstate(over="ignore", invalid="ignore"):
        sums = ridge.accumulate_normal_equations(
            groups, (start + end) / 2, counterparts[mask], np.ones(len(groups)), ratings
        )
        outcomes = np.where((is_exact | has_sums)[:, None], end, end - start)
    recurring = entities.filter(has_next)
    return pa.table(
        {
            "source": recurring["slice"],
            "slice": recurring["next_slice"],
            "side": recurring["side"],
            "id": recurring["id"],
            "outcome": from_matrix(outcomes[has_next]),
            "start": _scatter_to_list_column(start[has_sums], has_sums[has_next]),
            "sums": _scatter_to_list_column(sums, has_sums[has_next]),
        }
    )


def finish_slice(
    inputs: pa.Table, events: pa.Table, rank: int, sgd_params: tuple[float, float]
) -> pa.Table:
    """Apply a slice's events and return (side, id, features) for ids that appear in no later slice."""
    entities, _, end, _ = _apply_slice_events(inputs, events, rank, sgd_params)
    vectors = entities.select(["side", "id"]).append_column(
        "features", from_matrix(end)
    )
    return vectors.filter(pc.is_null(entities["next_slice"]))


def propagate_start_vectors(
    results: pa.Table, rank: int, sgd_params: tuple[float, float]
) -> pa.Table:
    """Use `run_slice` results to refine each id's start vector in every slice after its first.

    The new estimate is the end vector that the id's previous slice would have produced from its own refined start.
    """
    results = results.sort_by([*USERS_FIRST, ("slice", "ascending")])
    ids = results["id"].to_numpy()
    is_user = pc.equal(results["side"], "user").to_numpy()
    is_last = np.append((ids[1:] != ids[:-1]) | (is_user[1:] != is_user[:-1]), True)
    ends = to_matrix(results["outcome"], rank)
    has_sums = pc.list_value_length(results["sums"]).to_numpy() > 0
    estimates = to_matrix(results["start"], rank)
    sums = to_matrix(results["sums"], ridge.n_sums(rank))
    rows = np.flatnonzero(np.roll(is_last, 1))
    sums_index = np.cumsum(has_sums) - 1
    with np.errstate(over="ignore", invalid="ignore"):
        while len(rows := rows[~is_last[rows]] + 1):
            cold, hot = rows[~has_sums[rows]], rows[has_sums[rows]]
            ends[cold] += ends[cold - 1]
            ends[hot] += _propagate_shifts(
                ends[hot - 1] - estimates[sums_index[hot]],
                sums[sums_index[hot]],
                *sgd_params,
            )
    return results.select(["side", "id", "source", "slice"]).append_column(
        "features", from_matrix(ends)
    )


def check_convergence(old: pa.Table, new: pa.Table, rank: int) -> pa.Table:
    """Return one row whose `settled` flag indicates whether a slice's start vector estimates have converged."""
    before, after = (
        to_matrix(estimates.sort_by(USERS_FIRST)["features"], rank)
        for estimates in (old, new)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        return pa.table(
            {
                "settled": [
                    np.allclose(
                        after, before, rtol=TOLERANCE, atol=TOLERANCE, equal_nan=True
                    )
                ]
            }
        )


def _apply_slice_events(
    inputs: pa.Table, events: pa.Table, rank: int, sgd_params: tuple[float, float]
) -> tuple[pa.Table, np.ndarray, np.ndarray, SgdSchedule]:
    """Apply a slice's events and return its entities, their start and end vectors, and the SGD schedule.

    `inputs` has one row per entity (user or item) in the slice. After the first iteration, it also has a start vector
    estimate for each entity seen in an earlier slice. An entity's `source` is the slice that produced its estimate.
    """
    events = events.sort_by([("received_at", "ascending"), ("event_id", "ascending")])
    is_entity = pc.is_valid(inputs["is_first"]).to_numpy()
    entities, estimates = (
        inputs.filter(mask).sort_by(USERS_FIRST) for mask in (is_entity, ~is_entity)
    )
    start = to_matrix(entities["features"], rank)
    sources = np.full(len(entities), NO_SLICE)
    if len(estimates):
        has_prev = ~entities["is_first"].to_numpy()
        start[has_prev], sources[has_prev] = (
            to_matrix(estimates["features"], rank),
            estimates["source"].to_numpy(),
        )
    ids = entities["id"].to_numpy()
    n_users = pc.equal(entities["side"], "user").to_numpy().sum()
    users = ids[:n_users].searchsorted(events["user_id"])
    items = n_users + ids[n_users:].searchsorted(events["item_id"])
    schedule = schedule_sequence(users, items, events["rating"].to_numpy())
    end = start.copy()
    apply_sgd_updates(end, end, schedule, *sgd_params)
    entities = entities.select(
        ["slice", "side", "id", "next_slice", "is_busy"]
    ).append_column("source", pa.array(sources))
    return entities, start, end, schedule


def _scatter_to_list_column(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Build a list column with the matrix rows where `mask` is true and empty lists elsewhere."""
    offsets = np.append(0, np.cumsum(mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix.ravel())


def _propagate_shifts(
    shifts: np.ndarray, sums: np.ndarray, step_size: float, penalty_weight: float
) -> np.ndarray:
    """Approximate each end vector's shift as exp(-H) times its start shift, where H is the cumulative curvature."""
    rank = shifts.shape[1]
    curvature = (
        2
        * step_size
        * ridge.build_augmented_matrices(sums, rank, penalty_weight)[:, :, :rank]
    )
    curvature[~(np.trace(curvature, axis1=1, axis2=2) < MAX_CURVATURE)] = (
        MAX_CURVATURE * np.eye(rank)
    )
    return np.linalg.solve(
        np.eye(rank) + curvature + curvature @ curvature / 2, shifts[:, :, None]
    )[:, :, 0]
