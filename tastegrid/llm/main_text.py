"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

Training labels come from semantic markup (`<article>`, `class="sidebar"`), so no manual labelling is
needed. Each page yields three training views: the original, one without markup hints, and one with
shuffled layout features. The model thus learns to follow markup in unseen layouts, and to identify
the main text of pages without hints by density, depth, position and siblings.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tastegrid.llm.arrays import counts_to_offsets, list_column
from tastegrid.llm.batches import map_text_chunks
from tastegrid.llm.boosting import BoostedTrees, GradientBoosting
from tastegrid.llm.dom import parse_html
from tastegrid.llm.page_features import Forest
from tastegrid.llm.sampling import filter_to_sample, stratified_sample
from tastegrid.sources.scratch import scratch_scope


@dataclass(frozen=True)
class ExtractorSettings:
    """Training settings. At most `n_pages` pages are sampled, with at most `nodes_per_page` nodes from each."""

    n_pages: int = 1000
    nodes_per_page: int = 16
    boosting: GradientBoosting = GradientBoosting()


@dataclass(frozen=True)
class MainTextExtractor:
    """Scores DOM nodes and selects the most likely subset in which descendants are consistent with ancestors."""

    trees: BoostedTrees

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text blocks of the full page in document order, separated by blank lines.

        Character references are decoded and whitespace within a block is collapsed to a single space.
        Returns an empty string if the page is null, empty or has no main text.
        """
        return map_text_chunks(self._extract, "STRING", html)

    def _extract(self, pages: pa.Array) -> pa.Array:
        forest = Forest([parse_html(html) for html in pages.to_pylist()])
        features = np.hstack(
            [forest.markup_features(), forest.layout_features()], dtype=np.float32
        )
        keep_mask = forest.best_choice(
            forest.suggestions() + self.trees.corrections(features)
        ).tolist()
        selected = (
            compress(forest.nodes[start:end], keep_mask[start:end])
            for start, end in pairwise(forest.bounds)
        )
        return pa.array(
            [
                "\n\n".join(node.text for node in nodes if node.text)
                for nodes in selected
            ],
            pa.string(),
        )


def fit_extractor(
    pages: DataFrame, settings: ExtractorSettings = ExtractorSettings()
) -> MainTextExtractor:
    """Fit an extractor on the page_id and html columns.

    Rows are not deduplicated. If the input is empty, the extractor relies on markup hints alone.
    """
    with scratch_scope():
        sample = stratified_sample(
            pages.selectExpr("page_id", "0 AS label"), "page_id", settings.n_pages
        )
        nodes = map_text_chunks(
            partial(_labelled_nodes, settings.nodes_per_page),
            "ARRAY<ARRAY<FLOAT>>",
            "html",
        )
        table = (
            filter_to_sample(pages.select("page_id", "html"), sample)
            .select("page_id", nodes.alias("nodes"))
            .toArrow()
        )
    rows = pc.list_flatten(table.sort_by("page_id")["nodes"])
    matrix = pc.list_flatten(rows).to_numpy().reshape(len(rows), -1 if len(rows) else 2)
    return MainTextExtractor(
        BoostedTrees.fit(matrix[:, 2:], matrix[:, 0], matrix[:, 1], settings.boosting)
    )


def _labelled_nodes(nodes_per_page: int, pages: pa.Array) -> pa.Array:
    """Sample nodes from each page and return training rows of label, initial log odds and features."""
    dom_trees = [parse_html(html) for html in pages.to_pylist()]
    forest = Forest(dom_trees)
    forest_without_hints = Forest(dom_trees, use_marks=False)
    prior_log_odds = forest.suggestions()
    layout = forest.layout_features()
    with_hints, without_hints = (
        np.column_stack(
            [prior_log_odds > 0, view.suggestions(), view.markup_features()]
        )
        for view in (forest, forest_without_hints)
    )
    samples = []
    for start, end in pairwise(forest.bounds):
        rng = np.random.default_rng(end - start)
        nodes = start + rng.permutation(end - start)[:nodes_per_page]
        shuffled_layout = rng.permuted(layout[nodes], axis=0)
        views = (
            (with_hints, layout[nodes]),
            (without_hints, layout[nodes]),
            (with_hints, shuffled_layout),
        )
        samples.append(
            np.block(
                [
                    [markup_view[nodes], layout_view]
                    for markup_view, layout_view in views
                ]
            )
        )
    matrix = np.concatenate(samples).astype(np.float32)
    vectors = list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    return list_column(vectors, counts_to_offsets([len(sample) for sample in samples]))
