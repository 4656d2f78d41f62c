"""Weakly supervised PII detection and redaction using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelling functions vote on each.
Expectation-maximisation estimates each function's reliability from the corpus-wide votes, and the
resulting soft labels train a logistic span classifier. Each text is processed within its own row, so
the only data shuffled is the counts of the few thousand possible vote and feature combinations.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tastegrid.llm.label_model import LabelModel
from tastegrid.llm.odds import sigmoid
from tastegrid.llm.pii_rules import (
    ENTITY_TYPES,
    LABELLING_FUNCTIONS,
    EntityType,
    is_valid,
    votes,
)

ENTITY_TYPE_NAMES = [entity_type.name for entity_type in ENTITY_TYPES]
BASE_ENTITY_TYPES = [
    entity_type.name for entity_type in ENTITY_TYPES if entity_type.is_base
]
CONTEXT_CHARS = 30
# The PII probability of a candidate with no positive votes, and the prior log odds before votes are added.
UNSUPPORTED_CHANCE, PRIOR_BIAS = 0.05, -0.75
RIDGE, NEWTON_STEPS = 0.5, 100
SPAN_FIELDS = "kind", "start", "end", "is_base"
PREFIX_SCAN_BLOCK_SIZE = 256
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier for candidate PII spans, with a bias and one weight per vote and per feature."""

    labellers: LabelModel
    bias: float
    vote_weights: list[float]
    trait_weights: dict[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans as an array of (kind, start, end, is_base), sorted by start and then entity type.

        Offsets are in code points, and the end is exclusive. Valid matches of base entity types are always
        included. Other candidates are included if the classifier accepts them and no base span contains
        them. Spans of different types may overlap. Null or empty text yields an empty array.
        """
        accepted = F.filter(
            _find_candidate_spans(text),
            lambda span: span["is_base"] | (self._log_odds(span) > 0),
        )
        spans = transform(
            accepted,
            lambda span: struct(*(span[name].alias(name) for name in SPAN_FIELDS)),
        )
        return _let(spans, _outside_base_spans)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its entity type, such as `[EMAIL]`.

        Overlapping spans are merged into one placeholder. Null text stays null.
        """
        text = col(text) if isinstance(text, str) else text
        return _let(
            self.spans(text),
            lambda spans: when(size(spans) > 0, _redact_spans(text, spans)).otherwise(
                text
            ),
        )

    def _log_odds(self, candidate: Column) -> Column:
        weights = map_from_arrays(
            lit(list(self.trait_weights)), lit(list(self.trait_weights.values()))
        )
        vote_terms = zip_with(
            votes(candidate), lit(self.vote_weights), lambda vote, weight: vote * weight
        )
        feature_terms = transform(
            _candidate_features(candidate),
            lambda name: coalesce(weights[name], lit(0.0)),
        )
        return aggregate(
            concat(vote_terms, feature_terms),
            lit(self.bias),
            lambda acc, term: acc + term,
        )


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit on all candidates in the `text` column, including duplicates. Fall back to the priors if there are none."""
    candidates = documents.select(explode(_find_candidate_spans("text")).alias("one"))
    candidate = col("one")
    features_df = candidates.select(
        votes(candidate).alias("votes"), _candidate_features(candidate).alias("traits")
    )
    rows = sorted(features_df.groupBy("votes", "traits").count().collect())
    patterns = np.reshape([row.votes for row in rows], (-1, len(LABELLING_FUNCTIONS)))
    counts = [row["count"] for row in rows]
    label_model = LabelModel.fit(LABELLING_FUNCTIONS, patterns, counts)
    posteriors = sigmoid(PRIOR_BIAS + patterns @ label_model.weights)
    targets = np.where((patterns > 0).any(axis=1), posteriors, UNSUPPORTED_CHANCE)
    feature_names = sorted(
        {*ENTITY_TYPE_NAMES, *(name for row in rows for name in row.traits)}
    )
    has_feature = np.reshape(
        [[name in row.traits for name in feature_names] for row in rows],
        (-1, len(feature_names)),
    )
    features = np.column_stack([np.ones(len(rows)), patterns, has_feature])
    prior = np.concatenate(
        [[PRIOR_BIAS], label_model.weights, np.zeros(len(feature_names))]
    )
    # Log-scale the counts so that boilerplate repeated across many pages does not outweigh rare entity types.
    bias, *weights = _fit_logistic(features, targets, np.log1p(counts), prior).tolist()
    return SpanClassifier(
        label_model,
        bias,
        weights[: len(LABELLING_FUNCTIONS)],
        dict(zip(feature_names, weights[len(LABELLING_FUNCTIONS) :])),
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic model to soft targets with a ridge penalty toward `prior`, using the 1/4 Hessian bound."""
    inverse_hessian = np.linalg.inv(
        features.T @ (weights[:, None] * features) / 4 + RIDGE * np.eye(len(prior))
    )
    coefficients = prior
    for _ in range(NEWTON_STEPS):
        residuals = weights * (sigmoid(features @ coefficients) - targets)
        coefficients = coefficients - inverse_hessian @ (
            residuals @ features + RIDGE * (coefficients - prior)
        )
    return coefficients


def _find_candidate_spans(text: Column | str) -> Column:
    """Return each type's leftmost non-overlapping matches, sorted by start then type, dropping invalid base matches."""
    text = coalesce(text, lit(""))

    def split_on_matches(entity_type: EntityType) -> Column:
        surfaces = regexp_extract_all(text, lit(entity_type.pattern), 0)
        gaps = split(text, entity_type.pattern)
        parts = struct(
            lit(entity_type.name).alias("kind"),
            surfaces.alias("surfaces"),
            gaps.alias("gaps"),
        )
        return when(text.rlike(entity_type.pattern), parts)

    by_hint = groupby(ENTITY_TYPES, lambda entity_type: entity_type.hint)
    splits = [
        when(text.rlike(hint), array(*map(split_on_matches, types))).otherwise(array())
        for hint, types in by_hint
    ]
    matches = flatten(
        transform(
            F.filter(concat(*splits), lambda cut: cut.isNotNull()), _locate_matches
        )
    )
    return sort_array(
        F.filter(matches, lambda match: ~match["is_base"] | match["is_valid"])
    )


def _locate_matches(cut: Column) -> Column:
    """Build the candidates for one entity type, deriving offsets from cumulative match and gap lengths."""
    entity_type = cut["kind"]
    surfaces = cut["surfaces"]
    gaps = cut["gaps"]

    def build_candidate(surface: Column, left_context: Column, end: Column) -> Column:
        return struct(
            (end - length(surface)).alias("start"),
            array_position(lit(ENTITY_TYPE_NAMES), entity_type).alias("order"),
            end.alias("end"),
            entity_type.alias("kind"),
            entity_type.isin(BASE_ENTITY_TYPES).alias("is_base"),
            is_valid(entity_type, surface).alias("is_valid"),
            surface.alias("surface"),
            substring(left_context, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        )

    ends = _prefix_scan(
        transform(surfaces, lambda surface, i: length(gaps[i]) + length(surface)),
        operator.add,
    )
    return _let(
        ends,
        lambda ends: transform(
            surfaces, lambda surface, i: build_candidate(surface, gaps[i], ends[i + 1])
        ),
    )


def _candidate_features(candidate: Column) -> Column:
    """Return the low-cardinality categorical features the classifier uses alongside the votes."""
    surface = candidate["surface"]
    left_context = candidate["before"]
    return array(
        candidate["kind"],
        concat(lit("length "), least(floor(log2(length(surface))), lit(6))),
        when(surface.rlike("[ .-]"), "in groups").otherwise("in one piece"),
        when(left_context.rlike(r"[:=]\W*+$"), "as a value")
        .when(left_context.rlike(r"(?:^|[.!?\n])\s*+$"), "opens a sentence")
        .otherwise("within a sentence"),
    )


def _outside_base_spans(spans: Column) -> Column:
    max_ends = _prefix_scan(
        transform(spans, lambda span: span["end"] * span["is_base"].cast("int")),
        greatest,
    )
    return _let(
        max_ends,
        lambda max_ends: F.filter(
            spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32 for constant-time offset lookup."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = concat(
                lit(BYTE_ORDER_MARK),
                substr(utf32, 4 * max_ends[i] + 1, 4 * (span["start"] - max_ends[i])),
            )
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i], concat(decode(gap, "UTF-32"), placeholder)
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    utf32 = encode(make_valid_utf8(text), "UTF-32")
    max_ends = _prefix_scan(spans["end"], greatest)
    return _let(
        utf32,
        lambda utf32: _let(
            max_ends, lambda max_ends: build_redacted_text(utf32, max_ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an array whose element i is the first i values folded with `combine`, starting from 0.

    Appending copies the array, so values are appended in blocks.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def append_block(acc: Column, block: Column) -> Column:
        block_scan = aggregate(block, array(element_at(acc, -1)), append_value)
        return concat(acc, F.slice(block_scan, 2, PREFIX_SCAN_BLOCK_SIZE))

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(PREFIX_SCAN_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(values, start, PREFIX_SCAN_BLOCK_SIZE)
        )

    return aggregate(_let(values, split_into_blocks), array(lit(0)), append_block)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per array element."""
    return transform(array(value), func)[0]
