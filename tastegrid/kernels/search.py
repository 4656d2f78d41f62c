"""Top-k similarity search between bounded-size sets of query and candidate vectors.

Candidates are sorted by id, so ties are broken by the smallest id.
`excluded` has two rows, holding the query and candidate indices of the pairs to exclude, sorted by query.
The top-k selectors return k candidate indices per query, padded with -1 if there are too few candidates.
"""

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrays import lookup_indices, sorted_vectors
from tastegrid.kernels.curve import WindowLayout, z_order_keys, normalize_rows
from tastegrid.kernels.parcels import pack_blocks, unpack_blocks

DOT = "dot"
PRUNED_DOT = "pruned_dot"
COSINE = "cosine"

# Cosine similarities are rounded to nine decimal places for comparison.
COSINE_SCALE = 1e9
SCORES_IN_CACHE = 1 << 16
QUERIES_PER_GROUP = 512
INITIAL_SHORTLIST_SIZE = 128
SCORE_BOUND_STDDEVS = 2
# Fibonacci hashing multiplier (2^64 / golden ratio). Distributes ids evenly regardless of their stride.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def search_tile(
    vectors: pa.Table, excluded_pairs: pa.Table, rank: int, k: int, method: str
) -> pa.Table:
    """Return the top-k candidates for each query in a tile, skipping excluded id pairs."""
    is_query = vectors["is_seeker"].to_numpy()
    query_ids, queries = sorted_vectors(vectors.filter(is_query), rank)
    candidate_ids, candidates = sorted_vectors(vectors.filter(~is_query), rank)
    if len(queries) == 0 or len(candidates) == 0:
        return pa.table({})
    excluded = _locate_excluded_pairs(
        query_ids,
        candidate_ids,
        excluded_pairs["id"].to_numpy(),
        excluded_pairs["match_id"].to_numpy(),
    )
    if method == COSINE:
        queries = normalize_rows(queries)
        candidates = normalize_rows(candidates)
    if method == PRUNED_DOT:
        top_k = select_top_k_pruned(queries, candidates, excluded, k)
    else:
        top_k = select_top_k_exact(queries, candidates, excluded, k, method)
    return _rank_matches(
        query_ids,
        candidate_ids[top_k],
        _score_candidates(queries, candidates, top_k),
        k,
        method,
    )


def search_segment(
    blocks: pa.Table, layout: WindowLayout, k: int, n_buckets: int
) -> pa.Table:
    """Return packed neighbour lists for all windows fully contained in a segment."""
    window_ids, ids, vectors = layout.of_stretch(blocks, whole=True)
    if len(ids) == 0:
        return pa.table({})
    starts = np.flatnonzero(np.diff(window_ids)) + 1
    neighbours = (
        _find_window_neighbours(*window, k)
        for window in zip(np.split(ids, starts), np.split(vectors, starts))
    )
    return _pack_neighbour_lists(*map(np.concatenate, zip(*neighbours)), n_buckets)


def extract_segment_boundaries(blocks: pa.Table, layout: WindowLayout) -> pa.Table:
    """Pack the vectors of windows that cross a segment boundary, keyed by window. `search_segment` skips these."""
    return pa.table(pack_blocks(*layout.of_stretch(blocks, whole=False)))


def search_boundary_window(blocks: pa.Table, k: int, n_buckets: int) -> pa.Table:
    """Return packed neighbour lists for one window reassembled from `extract_segment_boundaries` output."""
    return _pack_neighbour_lists(
        *_find_window_neighbours(*unpack_blocks(blocks), k), n_buckets
    )


def _find_window_neighbours(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return a window's ids with the ids and scores of their k nearest neighbours, excluding self-matches."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    top_k = select_top_k_exact(
        vectors, vectors, _locate_excluded_pairs(ids, ids, ids, ids), k, DOT
    )
    return ids, ids[top_k], _score_candidates(vectors, vectors, top_k)


def _pack_neighbour_lists(
    ids: np.ndarray, match_ids: np.ndarray, scores: np.ndarray, n_buckets: int
) -> pa.Table:
    buckets = (
        ids.astype(np.uint64) * np.uint64(HASH_MULTIPLIER) >> 32
    ) * n_buckets >> 32
    return pa.table(pack_blocks(buckets, ids, match_ids, scores))


def merge_windows(blocks: pa.Table, k: int) -> pa.Table:
    """Merge per-window neighbour lists into the top-k distinct matches for each id."""
    query_ids, neighbour_ids, neighbour_scores = unpack_blocks(blocks)
    order = np.argsort(query_ids, kind="stable")
    ids, offsets, row = np.unique(
        query_ids[order], return_index=True, return_inverse=True
    )
    list_index = np.arange(len(query_ids)) - offsets[row]
    shape = (len(ids), list_index.max() + 1, k)
    match_ids = np.zeros(shape, dtype=np.int64)
    scores = np.full(shape, -np.inf)
    match_ids[row, list_index], scores[row, list_index] = (
        neighbour_ids[order],
        neighbour_scores[order],
    )
    return _rank_matches(
        ids, match_ids.reshape(len(ids), -1), scores.reshape(len(ids), -1), k, COSINE
    )


def _score_candidates(
    queries: np.ndarray, candidates: np.ndarray, top_k: np.ndarray
) -> np.ndarray:
    """Score the selected candidates, summing in component order so a pair's score is identical across tasks."""
    scores = sum(
        queries[:, [j]] * candidates[:, j].take(top_k) for j in range(queries.shape[1])
    )
    return np.where(top_k >= 0, scores, -np.inf)


def _rank_matches(
    ids: np.ndarray, match_ids: np.ndarray, scores: np.ndarray, k: int, method: str
) -> pa.Table:
    """Return each id's top-k distinct matches as (id, place, match_id, score, merit), where `merit` is the sort key."""
    sort_keys = np.rint(scores * COSINE_SCALE) if method == COSINE else scores
    order = np.lexsort((match_ids, -sort_keys))
    match_ids, scores, sort_keys = (
        np.take_along_axis(values, order, 1)
        for values in (match_ids, scores, sort_keys)
    )
    is_distinct = scores != -np.inf
    is_distinct[:, 1:] &= match_ids[:, 1:] != match_ids[:, :-1]
    ranks = np.cumsum(is_distinct, axis=1, dtype=np.int32)
    mask = is_distinct & (ranks <= k)
    columns = {
        "place": ranks,
        "match_id": match_ids,
        "score": scores,
        "merit": sort_keys,
    }
    return pa.table(
        {"id": ids.repeat(mask.sum(axis=1))}
        | {name: values[mask] for name, values in columns.items()}
    )


def select_top_k_exact(
    queries: np.ndarray,
    candidates: np.ndarray,
    excluded: np.ndarray,
    k: int,
    method: str,
) -> np.ndarray:
    """Select the top-k candidates by brute force, chunking the matrix products to fit in the CPU cache."""
    _, first_indices, inverse = np.unique(
        candidates, axis=0, return_index=True, return_inverse=True
    )
    canonical = first_indices[inverse.ravel()]
    duplicates = np.flatnonzero(canonical != np.arange(len(candidates)))
    chunk_size = max(8, SCORES_IN_CACHE // len(candidates))
    if method == COSINE:
        queries = queries * COSINE_SCALE
    top_k = []
    for start in range(0, len(queries), chunk_size):
        scores = queries[start : start + chunk_size] @ candidates.T
        # Duplicate vectors must tie, but a matrix product may round their scores differently in the last bit.
        scores[:, duplicates] = scores[:, canonical[duplicates]]
        if method == COSINE:
            np.rint(scores, out=scores)
        top_k.append(
            _top_k_columns(scores, _slice_by_query(excluded, start, chunk_size), k)[0]
        )
    return np.concatenate(top_k)


def select_top_k_pruned(
    queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
) -> np.ndarray:
    """Select the approximate top-k by dot product, pruning candidates per group of queries with similar directions."""
    unit_queries = normalize_rows(queries)
    order = np.argsort(z_order_keys(unit_queries, 0), kind="stable")
    inverse_order = np.argsort(order)
    unit_queries, excluded = unit_queries[order], _sort_by_query(
        np.stack([inverse_order[excluded[0]], excluded[1]])
    )
    size = QUERIES_PER_GROUP
    top_k = [
        _select_top_k_for_group(
            unit_queries[start : start + size],
            candidates,
            _slice_by_query(excluded, start, size),
            k,
        )
        for start in range(0, len(unit_queries), size)
    ]
    return np.concatenate(top_k)[inverse_order]


def _select_top_k_for_group(
    queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
) -> np.ndarray:
    """Select the top-k for a group of queries from a shortlist ranked by a heuristic upper bound on the score.

    A candidate's bound is its mean score over the group plus `SCORE_BOUND_STDDEVS` standard deviations.
    A query's shortlist doubles until its k-th score is at least the bound of every pruned candidate, so
    outlier queries and queries with many exclusions may scan all candidates.
    """
    centroid = queries.mean(axis=0)
    covariance = (queries - centroid).T @ (queries - centroid) / len(queries)
    # Mean-centring the candidates preserves the ranking and reduces score variance within the group.
    mean_candidate = candidates.mean(axis=0)
    centred = candidates - mean_candidate
    base_scores = queries @ mean_candidate
    variance = np.einsum("ck,ck->c", centred @ covariance, centred)
    score_bounds = centred @ centroid + SCORE_BOUND_STDDEVS * np.sqrt(
        np.maximum(variance, 0)
    )
    ranking = np.argsort(-score_bounds)
    top_k = np.empty((len(queries), k), dtype=np.int64)
    pending = np.arange(len(queries))
    shortlist_size = INITIAL_SHORTLIST_SIZE
    while len(pending):
        shortlist = np.sort(ranking[:shortlist_size])
        local_excluded = _locate_excluded_pairs(pending, shortlist, *excluded)
        local_top_k, kth_score = _top_k_columns(
            queries[pending] @ candidates[shortlist].T, local_excluded, k
        )
        top_k[pending] = np.where(local_top_k >= 0, shortlist[local_top_k], -1)
        max_pruned_bound = (
            score_bounds[ranking[shortlist_size]]
            if shortlist_size < len(ranking)
            else -np.inf
        )
        pending = pending[kth_score - base_scores[pending] < max_pruned_bound]
        shortlist_size = 2 * shortlist_size
    return top_k


def _top_k_columns(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k column indices and its k-th score. Modifies `scores` in place."""
    scores[excluded[0], excluded[1]] = -np.inf
    rows = np.arange(len(scores))
    top_k = np.empty((k, len(scores)), dtype=np.int64)
    top_scores = np.empty((k, len(scores)))
    for i in range(k):
        top_k[i] = column = scores.argmax(axis=1)
        top_scores[i] = scores[rows, column]
        scores[rows, column] = -np.inf
    return np.where(top_scores == -np.inf, -1, top_k).T, top_scores[-1]


def _locate_excluded_pairs(
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
) -> np.ndarray:
    """Map (left, right) id pairs to indices in the sorted query and candidate ids, dropping unmatched pairs."""
    excluded = np.stack(
        [lookup_indices(query_ids, left_ids), lookup_indices(candidate_ids, right_ids)]
    )
    return _sort_by_query(excluded[:, (excluded >= 0).all(axis=0)])


def _sort_by_query(excluded: np.ndarray) -> np.ndarray:
    return excluded[:, np.argsort(excluded[0], kind="stable")]


def _slice_by_query(excluded: np.ndarray, start: int, count: int) -> np.ndarray:
    """Return the excluded pairs for queries in [start, start + count), with query indices rebased to 0."""
    low, high = np.searchsorted(excluded[0], [start, start + count])
    return excluded[:, low:high] - [[start], [0]]
