"""Benchmark contamination detection in training documents, using approximate substring matching.

By the pigeonhole principle, a match with at most k edits leaves one of an item's k + 1 segments intact.
Documents are therefore searched for exact segments, and edit distances are computed only around the hits.
By the same argument, some run of j consecutive segments has fewer than j edits. A run fits in a machine
word, so a vectorized prefilter can reject thousands of false positives before the full item is verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tastegrid.llm.arrays import counts_to_offsets, code_points, concat_ranges
from tastegrid.llm.batches import map_text_chunks
from tastegrid.llm.edit_distance import WORD_BITS, infix_distance, infix_distances
from tastegrid.operators.frames import union_all
from tastegrid.sources.scratch import materialize

MATCH_TYPE = "ARRAY<STRUCT<item_id BIGINT, edits INT>>"
ARROW_MATCH_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
HITS_PER_CHECK = 8192


@dataclass(frozen=True)
class FuzzyMatchSettings:
    """Settings for fuzzy matching against benchmark items.

    A match allows `edit_percent` edits per 100 characters, after normalizing case and whitespace.
    Items shorter than `min_item_chars` are skipped because they match by chance. Every task holds an
    index of the benchmark, so a benchmark larger than `max_index_chars` is matched in multiple passes.
    """

    edit_percent: int = 10
    min_item_chars: int = 30
    max_index_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent <= 50 or self.min_item_chars < 1:
            raise ValueError(
                f"Edits must be 0 to 50 percent, and items at least one character: {self}"
            )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: FuzzyMatchSettings = FuzzyMatchSettings(),
) -> DataFrame:
    """Return each row's doc_id and `matches`: the benchmark items in its text as (item_id, edits), sorted by item_id.

    Null or empty texts have no matches, and null items are ignored. Items with identical text are all
    reported, and duplicate input rows produce duplicate results. Only doc_id and text are read from
    `documents`, and only item_id and text from `benchmark`.
    """
    searched, matches = _search_benchmark(
        documents.select("doc_id", "text"), benchmark, settings
    )
    return searched.select("doc_id", sort_array(matches).alias("matches"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: FuzzyMatchSettings = FuzzyMatchSettings(),
) -> DataFrame:
    """Drop the rows in which `find_benchmark_items` finds a match, preserving all input columns."""
    searched, matches = _search_benchmark(documents, benchmark, settings)
    return searched.filter(size(matches) == 0).select(documents["*"])


def normalize_text(text: str) -> str:
    """Case-fold text and collapse whitespace for comparison."""
    return " ".join(text.casefold().split())


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, settings: FuzzyMatchSettings
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with helper columns, and an expression for each document's matches.

    The expression searches for the last benchmark partition inline. Each earlier partition gets a
    separate pass that materializes only its hits, so the corpus is never copied.
    """
    no_matches = array().cast(MATCH_TYPE)
    row_key = struct("doc_id", xxhash64("text"))
    matches, hit_dfs = no_matches, []
    for partition_matches in _parts(benchmark, settings):
        if matches is not no_matches:
            exploded = documents.select(
                row_key.alias("row"), explode_outer(matches).alias("match")
            )
            hit_dfs.append(materialize(exploded.dropna(subset="match")))
        matches = partition_matches
    if not hit_dfs:
        return documents, matches
    prior = union_all(hit_dfs).groupBy("row").agg(collect_set("match").alias("matches"))
    return documents.join(prior, row_key == prior.row, "left"), concat(
        coalesce(prior.matches, no_matches), matches
    )


def _parts(benchmark: DataFrame, settings: FuzzyMatchSettings) -> Iterator[Column]:
    """Yield a match expression over the `text` column for each bounded-size partition of the benchmark."""
    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        col("text").isNotNull()
    )
    n_partitions = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 0) / settings.max_index_chars
    )
    for partition in range(n_partitions):
        in_partition = pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition
        index = SubstringIndex(
            items.filter(in_partition).distinct().collect(), settings
        )
        if index.items:
            yield map_text_chunks(index.matches, MATCH_TYPE, "text")


class SubstringIndex:
    """An Aho-Corasick index of benchmark item segments, with each segment's position in its run and item."""

    def __init__(self, items: list[tuple[int, str]], settings: FuzzyMatchSettings):
        normalized = dict.fromkeys(
            (item_id, normalize_text(text)) for item_id, text in items
        )
        self.items = [
            (item_id, text)
            for item_id, text in normalized
            if len(text) >= settings.min_item_chars
        ]
        self._budgets = [
            len(text) * settings.edit_percent // 100 for _, text in self.items
        ]
        runs, postings = [], {}
        for item, ((_, text), max_edits) in enumerate(zip(self.items, self._budgets)):
            segment_offsets = [
                len(text) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            segments_per_run = max(
                1, WORD_BITS // math.ceil(len(text) / (max_edits + 1))
            )
            for first_segment in range(0, max_edits + 1, segments_per_run):
                offsets = segment_offsets[
                    first_segment : first_segment + segments_per_run + 1
                ]
                for start, end in pairwise(offsets):
                    postings.setdefault(text[start:end], []).append(
                        (len(runs), end - 1 - offsets[0])
                    )
                runs.append(
                    (
                        item,
                        offsets[0],
                        min(offsets[-1] - offsets[0], WORD_BITS),
                        len(offsets) - 2,
                    )
                )
        self._run_items, self._run_starts, self._run_lengths, self._run_budgets = (
            np.reshape(runs, (-1, 4)).T
        )
        patterns = (
            self.items[item][1][start : start + WORD_BITS].ljust(WORD_BITS)
            for item, start, _, _ in runs
        )
        self._run_symbols = _to_low_bytes("".join(patterns)).reshape(-1, WORD_BITS)
        self._uses = np.array(
            [posting for posting_list in postings.values() for posting in posting_list]
        )
        self._use_bounds = counts_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self._automaton.add_word(segment, segment_id)
        self._automaton.make_automaton()

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the items matched in each text, with their minimum edit distances."""
        normalized = [normalize_text(text) for text in texts.to_pylist()]
        offsets = counts_to_offsets([len(text) + 1 for text in normalized])
        best_edits = [{} for _ in normalized]
        for row, item, start in self._alignments("\n".join(normalized), offsets):
            (item_id, pattern), max_edits = self.items[item], self._budgets[item]
            if best_edits[row].get(item_id) != 0:
                edits = infix_distance(
                    pattern,
                    normalized[row][
                        max(0, start - max_edits) : start + len(pattern) + max_edits
                    ],
                )
                if edits <= min(max_edits, best_edits[row].get(item_id, max_edits)):
                    best_edits[row][item_id] = edits
        return pa.array(
            [list(edits_by_item.items()) for edits_by_item in best_edits],
            ARROW_MATCH_TYPE,
        )

    def _alignments(self, joined_text: str, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield (row, item index, item start within the row) for each hit whose run is within its edit limit."""
        symbols = _to_low_bytes(joined_text)
        hits = self._automaton.iter(joined_text)
        window_offsets = np.arange(
            WORD_BITS + 2 * self._run_budgets.max(), dtype=np.int32
        )
        while hit_batch := list(islice(hits, HITS_PER_CHECK)):
            ends, segments = np.array(hit_batch).T
            n_postings = self._use_bounds[segments + 1] - self._use_bounds[segments]
            candidates = np.column_stack(
                [
                    np.repeat(ends, n_postings),
                    self._uses[concat_ranges(self._use_bounds[segments], n_postings)],
                ]
            )
            for chunk in np.array_split(
                candidates, math.ceil(len(candidates) / HITS_PER_CHECK / 2)
            ):
                ends, runs, ends_in_run = chunk.T
                starts = ends - ends_in_run
                max_edits = self._run_budgets[runs]
                windows = symbols.take(
                    (starts - max_edits)[:, None] + window_offsets, mode="clip"
                )
                unique_runs, inverse = np.unique(runs, return_inverse=True)
                passed = (
                    infix_distances(
                        self._run_symbols[unique_runs],
                        self._run_lengths[unique_runs],
                        inverse,
                        windows,
                    )
                    <= max_edits
                )
                rows = np.searchsorted(offsets, ends, side="right") - 1
                alignments = np.column_stack(
                    [
                        rows,
                        self._run_items[runs],
                        starts - self._run_starts[runs] - offsets[rows],
                    ]
                )
                yield from np.unique(alignments[passed], axis=0).tolist()


def _to_low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions can only lower an edit distance, so no match is lost."""
    return code_points(text).astype(np.uint8)
