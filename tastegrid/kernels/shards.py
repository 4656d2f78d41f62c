"""Executor-side kernels for sharded training. See `tastegrid.training.shards` for the data layout."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels.arrays import (
    iter_rows,
    from_matrix,
    pack_arrays,
    lookup_indices,
    sorted_vectors,
    unpack,
)
from tastegrid.kernels.descent import SgdSchedule, schedule_matrix
from tastegrid.kernels.pairs import Pairs, index_pairs

RESULT_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "side": pa.string(),
        "id": pa.int64(),
        "sums": pa.list_(pa.float64()),
        "vectors": pa.binary(),
        "finite": pa.bool_(),
        "n_ratings": pa.int64(),
        "sse": pa.float64(),
        "norms": pa.float64(),
    }
)


class Shard(NamedTuple):
    """A shard's user-item pairs, fold assignments, optional SGD schedule and current factor vectors."""

    number: int
    pairs: Pairs
    folds: np.ndarray
    plan: SgdSchedule | None
    is_shared_user: np.ndarray
    p: np.ndarray
    q: np.ndarray

    def subset(self, mask: np.ndarray) -> "Shard":
        """Filter the shard to the selected pairs and their ids. The schedule is dropped unless all are selected."""
        if mask.all():
            return self
        pairs, users, items = self.pairs.subset(mask)
        vectors = self.p[users], self.q[items]
        return Shard(
            self.number,
            pairs,
            self.folds[mask],
            None,
            self.is_shared_user[users],
            *vectors
        )


class StepResult(NamedTuple):
    """The output of a training step: updated user vectors, and per-id partial sums for users and items.

    Partial sums of shared ids are aggregated across shards. A side with no sums keeps its local vector copies.
    """

    p: np.ndarray
    user_sums: np.ndarray | None = None
    item_sums: np.ndarray | None = None


Step = Callable[[Shard], StepResult]


def pack_shard(rows: pa.Table, with_plan: bool) -> pa.Table:
    """Serialize one shard's user-item pairs into a single row."""
    pairs = index_pairs(rows)
    is_shared_user = np.bincount(pairs.users, rows["busy"].to_numpy()) > 0
    plan = pack_arrays(*schedule_matrix(pairs)) if with_plan else b""
    folds = (
        rows["fold"].to_numpy()
        if "fold" in rows.column_names
        else np.zeros(len(rows), dtype=int)
    )
    packed = pack_arrays(
        is_shared_user, folds.astype(np.min_scalar_type(folds.max())), *pairs
    )
    n_local_users = np.count_nonzero(~is_shared_user)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "n_own_users": [n_local_users],
            "pairs": [packed],
            "plan": [plan],
        }
    )


def run_step(inputs: pa.Table, bundle: pa.Table, rank: int, step: Step) -> pa.Table:
    """Run a training step on each shard in a bundle and return three kinds of rows.

    `own` holds the loss before the step and the packed vectors of shard-local users after it.
    `sums` holds the partial sums of one shared id. `copies` holds the packed shared vectors of a side with no sums.
    """
    if len(bundle) == 0:
        return pa.table({})
    rows = pa.concat_tables(
        _run_shard_step(shard, step) for shard in unpack_shards(inputs, bundle, rank)
    )
    return rows.append_column("bundle", pa.repeat(bundle["bundle"][0], len(rows)))


def _run_shard_step(shard: Shard, step: Step) -> pa.Table:
    pairs = shard.pairs
    is_shared = shard.is_shared_user
    with np.errstate(over="ignore", invalid="ignore"):
        loss = shard_loss(shard)
        p, user_sums, item_sums = step(shard)
    local_row = {
        "kind": "own",
        "side": "user",
        "vectors": pack_arrays(pairs.user_ids[~is_shared], p[~is_shared]),
        "finite": np.isfinite(p).all() and np.isfinite(shard.q).all(),
    }
    tables = [
        pa.Table.from_pylist([local_row | loss], RESULT_SCHEMA),
        _build_shared_sum_rows("user", pairs.user_ids, p, user_sums, is_shared),
        _build_shared_sum_rows("item", pairs.item_ids, shard.q, item_sums, slice(None)),
    ]
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.append_column("shard", pa.repeat(np.int32(shard.number), len(rows)))


def unpack_shards(inputs: pa.Table, bundle: pa.Table, rank: int) -> Iterator[Shard]:
    """Lazily deserialize a bundle's shards, attaching the input vectors whose `shard` matches or is null."""
    for packed in iter_rows(bundle.to_batches()):
        is_shared_user, folds, *arrays = unpack(packed["pairs"])
        pairs = Pairs(*arrays)
        plan = SgdSchedule(*unpack(packed["plan"])) if packed["plan"] else None
        rows = inputs.filter(pc.equal(inputs["shard"], packed["shard"]).fill_null(True))
        p = _gather_vectors(rows, "user", pairs.user_ids, rank)
        q = _gather_vectors(rows, "item", pairs.item_ids, rank)
        yield Shard(packed["shard"], pairs, folds, plan, is_shared_user, p, q)


def _gather_vectors(
    inputs: pa.Table, side: str, ids: np.ndarray, rank: int
) -> np.ndarray:
    """Look up the vectors for `ids` in both per-id and packed rows. Missing ids get zero vectors."""
    rows = inputs.filter(pc.equal(inputs["side"], side))
    per_id_vectors = sorted_vectors(rows.select(["id", "features"]).drop_null(), rank)
    gathered = np.zeros((len(ids), rank))
    for source_ids, vectors in [
        per_id_vectors,
        *map(unpack, rows["vectors"].drop_null().to_pylist()),
    ]:
        indices = lookup_indices(ids, source_ids)
        gathered[indices[indices >= 0]] = vectors[indices >= 0]
    return gathered


def shard_loss(shard: Shard) -> dict:
    """Return the rating count, the sum of squared errors and the squared vector norms summed over ratings."""
    pairs, p, q = shard.pairs, shard.p, shard.q
    norms = (p * p).sum(axis=1)[pairs.users] + (q * q).sum(axis=1)[pairs.items]
    return {
        "n_ratings": int(pairs.n.sum()),
        "sse": pairs.squared_errors(p, q).sum(),
        "norms": pairs.n @ norms,
    }


def _build_shared_sum_rows(
    side: str,
    ids: np.ndarray,
    vectors: np.ndarray,
    sums: np.ndarray | None,
    shared: np.ndarray | slice,
) -> pa.Table:
    ids = ids[shared]
    if sums is None:
        return pa.table(
            {
                "kind": ["copies"],
                "side": [side],
                "vectors": [pack_arrays(ids, vectors[shared])],
            }
        )
    labels = {"kind": pa.repeat("sums", len(ids)), "side": pa.repeat(side, len(ids))}
    return pa.table(labels | {"id": ids, "sums": from_matrix(sums[shared])})
