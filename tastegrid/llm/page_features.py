"""Vectorized DOM node features, heuristic labels and tree-consistent node selection for a batch of pages."""

import zlib

import numpy as np

from tastegrid.llm.arrays import counts_to_offsets, counts_to_row_indices, run_offsets
from tastegrid.llm.dom import TEXT, Node
from tastegrid.llm.page_marks import CONTENT_MARKERS, BOILERPLATE_MARKERS

HEADINGS = "h1", "h2", "h3", "h4", "h5", "h6"
TAG_GROUPS = (
    TEXT,
    "p blockquote pre",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dd dt",
    "table tbody tr td th",
    "div",
)
GROUP_OF_TAG = {
    tag: group for group, tags in enumerate(TAG_GROUPS) for tag in tags.split()
}
TOKEN_BUCKETS = 16
# A sibling of the densest element continues the article if it has the same name tokens and over this ratio of its text.
CONTINUATION_SHARE = 0.25


class Forest:
    """A batch of DOM trees with consecutively indexed nodes. Region markers are ignored if `use_marks` is False."""

    def __init__(self, pages: list[list[Node]], use_marks: bool = True):
        self.nodes = [node for page in pages for node in page]
        self.bounds = counts_to_offsets([len(page) for page in pages])
        self._roots = self.bounds[counts_to_row_indices(np.diff(self.bounds))]
        self._parents = self._roots + [node.parent for node in self.nodes]
        depths = [0] * len(self.nodes)
        for index, parent in enumerate(self._parents.tolist()):
            depths[index] = depths[parent] + (parent != index)
        self._depths = np.array(depths)
        depth_order = np.argsort(self._depths, kind="stable")
        self._levels = np.split(
            depth_order, run_offsets(self._depths[depth_order])[1:-1]
        )[1:]

        self._own_chars = np.array([len(node.text) for node in self.nodes])
        self._chars = self._below(self._own_chars)
        self._prose = self._chars - self._below(
            [node.link_chars for node in self.nodes]
        )
        self._link_density = 1 - self._prose / self._chars.clip(1)
        self._page_share = self._prose / self._prose[self._roots].clip(1)
        self._tags = np.array([node.tag for node in self.nodes])
        self._headlines = self._below(self._tags == "h1")
        self._names = [
            node.tokens | {node.tag} if use_marks else frozenset()
            for node in self.nodes
        ]
        self._in_content, self._in_furniture = self._regions()
        self._page_is_marked = (
            self._below(self._own_chars * self._in_content)[self._roots] > 0
        )

    def markup_features(self) -> np.ndarray:
        """Return per-node markup features: subtree content ratio, region flags and hashed tokens on the root path."""
        content_ratio = self._below(
            self._own_chars * self._in_content
        ) / self._chars.clip(1)
        token_counts = self._above(self._hashed_tokens())
        return np.column_stack(
            [content_ratio, self._in_furniture, self._page_is_marked, token_counts]
        )

    def layout_features(self) -> np.ndarray:
        """Return per-node layout features: density and tag of the node and its ancestors, depth, position, siblings."""
        parents = self._parents
        n_blocks = self._below(self._own_chars > 0)
        n_siblings = np.bincount(parents, minlength=len(parents))[parents]
        n_punctuation = self._below(
            [node.text.count(".") + node.text.count(",") for node in self.nodes]
        )
        char_offsets = counts_to_offsets(self._own_chars)[:-1]
        groups = np.array(
            [GROUP_OF_TAG.get(node.tag, len(TAG_GROUPS) - 1) for node in self.nodes]
        )
        subtree = [
            self._chars,
            self._page_share,
            self._link_density,
            self._chars / n_blocks.clip(1),
            n_blocks,
            groups,
        ]
        columns = [
            *subtree,
            *(column[parents] for column in subtree),
            *(column[parents[parents]] for column in subtree),
            self._chars / self._below(np.ones(len(parents))),
            n_punctuation / self._chars.clip(1),
            self._headlines[parents[parents]],
            self._depths,
            (char_offsets - char_offsets[self._roots])
            / self._chars[self._roots].clip(1),
            n_siblings,
            self._chars * n_siblings / self._chars[parents].clip(1),
        ]
        return np.column_stack(columns)

    def suggestions(self) -> np.ndarray:
        """Label nodes as containing main text (1) or not (-1) using region markers, falling back to text density."""
        is_menu = (self._link_density > 0.5) & (
            self._link_density[self._parents[self._parents]] > 0.8
        )
        in_region = np.where(
            self._page_is_marked, self._in_content, self._in_densest_region()
        )
        labels = np.where(in_region & ~is_menu & ~self._in_furniture, 1, -1)
        labels[self._own_chars == 0] = -1
        for level in reversed(self._levels):
            np.maximum.at(labels, self._parents[level], labels[level])
        return labels

    def best_choice(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask, subject to no kept node having a dropped ancestor."""
        gains = log_odds.astype(float)
        for level in reversed(self._levels):
            np.add.at(gains, self._parents[level], gains[level].clip(0))
        return self._above(gains < 0) == 0

    def _regions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the nodes inside elements marked as content and as boilerplate.

        Boilerplate markers are ignored on wrappers around most of the page and on the header containing
        an article's headline. If articles hold over a third of the content, only they count as content.
        """
        is_page = np.isin(self._tags, ["html", "body"])
        in_article = self._above(self._tags == "article") > 0
        is_content = (
            np.array([not CONTENT_MARKERS.isdisjoint(names) for names in self._names])
            & ~is_page
        )
        boilerplate_markers = [BOILERPLATE_MARKERS & names for names in self._names]
        is_article_header = (
            np.array([markers == {"header"} for markers in boilerplate_markers])
            & in_article
        )
        is_exempt = is_page | (self._headlines > 0) & (
            is_article_header | (self._page_share > 0.5)
        )
        n_content_markers = self._below(is_content)
        is_exempt |= (n_content_markers == n_content_markers[self._roots].clip(1)) & (
            self._page_share > 0.8
        )
        in_boilerplate = (
            self._above(
                np.array([bool(markers) for markers in boilerplate_markers])
                & ~is_exempt
            )
            > 0
        )
        in_boilerplate |= self._in_side_articles(in_boilerplate)
        in_content = (self._above(is_content) > 0) & ~in_boilerplate
        articles_only = (
            self._below(self._own_chars * in_content * np.where(in_article, 2, -1))[
                self._roots
            ]
            > 0
        )
        return in_content & (in_article | ~articles_only), in_boilerplate

    def _in_side_articles(self, in_boilerplate: np.ndarray) -> np.ndarray:
        """Flag nodes in secondary articles (comments, teasers) when a main article has a headline and body text.

        Containers holding only secondary articles and a heading are flagged too.
        """
        is_article = (self._tags == "article") & np.array(
            ["article" in names for names in self._names]
        )
        is_secondary = is_article & (self._headlines == 0) & (self._page_share <= 0.5)
        body_chars = (
            self._own_chars
            * ~in_boilerplate
            * (self._above(is_secondary | np.isin(self._tags, HEADINGS)) == 0)
        )
        has_main_article = (
            self._below(body_chars * self._above(is_article & (self._headlines > 0)))[
                self._roots
            ]
            > 0
        )
        has_only_secondary = (
            (self._below(is_secondary) > 0)
            & (self._below(body_chars) == 0)
            & (self._headlines == 0)
        )
        return has_main_article & (self._above(has_only_secondary) > 0)

    def _in_densest_region(self) -> np.ndarray:
        """Flag nodes in a headline, in the element with the most paragraph text, or in siblings that continue it."""
        parents = self._parents
        prose_chars = self._prose * (self._own_chars > 0) * ~self._in_furniture
        scores = np.bincount(parents, prose_chars, len(parents))
        is_paragraph = ~np.isin(self._tags, ["html", "body", "div", "section", "td"])
        scores = (
            np.bincount(parents, scores * is_paragraph, len(parents))
            + scores * ~is_paragraph
        )
        densest = np.lexsort((-scores, self._roots))[self._roots]
        is_region = (parents == parents[densest]) & (
            scores > CONTINUATION_SHARE * scores[densest]
        )
        for index in np.flatnonzero(is_region):
            is_region[index] = self._names[index] == self._names[densest[index]]
        return (
            self._above(is_region | (self._tags == "h1") & (self._link_density < 0.5))
            > 0
        )

    def _hashed_tokens(self) -> np.ndarray:
        counts = np.zeros((len(self.nodes), TOKEN_BUCKETS))
        for index, (node, names) in enumerate(zip(self.nodes, self._names)):
            for token in node.tokens & names:
                counts[index, zlib.crc32(token.encode()) % TOKEN_BUCKETS] += 1
        return counts

    def _below(self, values: np.ndarray | list) -> np.ndarray:
        """Sum the values over each node's subtree."""
        sums = np.array(values, dtype=float)
        for level in reversed(self._levels):
            np.add.at(sums, self._parents[level], sums[level])
        return sums

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum the values along the path from the root to each node."""
        sums = values.astype(float)
        for level in self._levels:
            sums[level] += sums[self._parents[level]]
        return sums
