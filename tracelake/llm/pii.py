"""Detect and redact PII using weak supervision and native column expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first pass
counts vote combinations across the corpus. Expectation-maximization estimates each labeler's reliability
from those counts, and the resulting soft labels train a logistic span classifier, which also uses features
that the labelers ignore. The second pass applies that classifier. Neither pass shuffles any text.

Null or empty text has no spans, and long text is not truncated. Rows are processed independently,
regardless of ids or duplicates. Other columns are preserved, and empty input produces empty output.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tracelake.functions.values import prevent_inlining, let, alias_columns
from tracelake.llm.corpus import (
    get_stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from tracelake.llm.expressions import (
    between,
    find_matches,
    merge_spans,
    prefix_sums,
    array_sum,
)
from tracelake.llm.pii_labelers import KINDS, PiiType
from tracelake.llm.weak_supervision import LabelModel, fit_logistic

CONTEXT_CHARACTERS = 40
# SQL expressions for a mention's length, digit ratio and preceding word, mapped to their cardinalities.
CATEGORICAL_FEATURES = {
    "least(floor(log2(length(m.text))), 5)": 6,
    "ceil(3 * regexp_count(m.text, '[0-9]') / length(m.text))": 4,
    r"pmod(hash(lower(regexp_extract(m.before, r'(\p{L}+)\P{L}*\z', 1))), 32)": 32,
}
_UTF32_BYTES = 4
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


@dataclass(frozen=True)
class SpanClassifier:
    """The fitted label model and classifier weights for one PII type."""

    label_model: LabelModel
    weights: Sequence[float]

    @classmethod
    def fit(cls, pii_type: PiiType, feature_counts: Sequence[Row]) -> "SpanClassifier":
        """Fit the classifier from the counts of each combination of active features."""
        features = np.zeros(
            (
                len(feature_counts),
                len(pii_type.labelers) + sum(CATEGORICAL_FEATURES.values()),
            )
        )
        for i, row in enumerate(feature_counts):
            features[i, row.features] = 1
        counts = np.array([row["count"] for row in feature_counts], float)
        fired = features[:, : len(pii_type.labelers)] > 0
        is_positive = np.array([labeler.in_favour for labeler in pii_type.labelers])
        label_model = LabelModel.fit(is_positive, fired, counts)
        # A candidate with no positive votes is a negative example, regardless of the class prior.
        targets = label_model.posterior(fired) * (fired & is_positive).any(axis=1)
        return cls(label_model, fit_logistic(features, targets, counts).tolist())


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII spans that pass strict validation or score above ``threshold``.

    Offsets are zero-based code point positions with exclusive ends. Spans of different types may overlap.
    A type with no training candidates scores 0.5, so by default only its strict matches are accepted.
    """

    classifiers: Mapping[str, SpanClassifier]
    kinds: Sequence[PiiType] = KINDS
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, docs: DataFrame, pii_types: Sequence[PiiType] = KINDS
    ) -> "PiiDetector":
        """Fit a detector on all candidate spans in the corpus. No labels are required."""
        candidates_df = _with_candidates(docs, pii_types).select(F.inline("candidates"))
        feature_counts = sorted(
            candidates_df.groupBy("kind", "features").count().collect()
        )
        classifiers = {
            pii_type.name: SpanClassifier.fit(
                pii_type, [row for row in feature_counts if row.kind == type_index]
            )
            for type_index, pii_type in enumerate(pii_types)
        }
        return cls(classifiers, pii_types)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``pii_spans`` (``start``, ``end``, ``certain``, ``kind``, ``score``), sorted by type and start."""
        return restore_input_columns(self._found(docs), "pii_spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each merged span in ``text`` with its first span's type, e.g. ``[EMAIL]``. Preserve nulls."""
        text = get_stashed_column("text")
        spans = F.col("pii_spans")
        redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
        return restore_input_columns(self._found(docs), text=redacted)

    def _found(self, docs: DataFrame) -> DataFrame:
        type_names = [pii_type.name for pii_type in self.kinds]
        weights_json = json.dumps(
            [self.classifiers[name].weights for name in type_names]
        )

        def score_candidate(candidate: Column) -> Column:
            weights = F.from_json(F.lit(weights_json), "array<array<double>>")[
                candidate["kind"]
            ]
            logit = array_sum(
                F.transform(candidate["features"], lambda feature: weights[feature]),
                "double",
            )
            span_fields = {
                field: candidate[field] for field in ("start", "end", "certain")
            }
            type_name = F.lit(type_names)[candidate["kind"]]
            return F.struct(
                *alias_columns(
                    **span_fields, kind=type_name, score=1 / (1 + F.exp(-logit))
                )
            )

        spans = F.transform(F.sort_array("candidates"), score_candidate)
        accepted_spans = F.filter(
            spans, lambda span: span["certain"] | (span["score"] > self.threshold)
        )
        return _with_candidates(docs, self.kinds).withColumn(
            "pii_spans", prevent_inlining(accepted_spans)
        )


def _with_candidates(docs: DataFrame, pii_types: Sequence[PiiType]) -> DataFrame:
    """Add ``candidates``, with each candidate's ``kind`` and active ``features`` encoded as indices."""
    type_indices, finders = zip(
        *[
            (i, finder)
            for i, pii_type in enumerate(pii_types)
            for finder in pii_type.finders
        ]
    )
    text = F.col("text")
    patterns = F.lit([finder.pattern for finder in finders])
    prefiltered_finders = [
        F.when(
            text.rlike(hint),
            F.lit([i for i, finder in enumerate(finders) if finder.hint == hint]),
        )
        for hint in dict.fromkeys(finder.hint for finder in finders)
    ]
    mentions = F.transform(
        F.concat(
            *[
                finder_indices.otherwise(F.array())
                for finder_indices in prefiltered_finders
            ]
        ),
        lambda finder_index: _find_mentions(text, finder_index, patterns[finder_index]),
    )
    candidates_sql = f"""transform(
        filter(mentions, m -> {_build_finder_case_expr(finder.plausible for finder in finders)}),
        m -> struct(
            {_build_finder_case_expr(map(str, type_indices))} AS kind, m.start AS start, m.`end` AS `end`,
            {_build_finder_case_expr(finder.certain for finder in finders)} AS certain,
            {_build_finder_case_expr(_build_features_expr(pii_types[i]) for i in type_indices)} AS features))"""
    mentions_df = stash_input_columns(docs, text=text_or_empty()).withColumn(
        "mentions", prevent_inlining(F.flatten(mentions))
    )
    return mentions_df.withColumn("candidates", F.expr(candidates_sql))


def _build_finder_case_expr(values: Iterable[str]) -> str:
    return f"CASE m.finder {' '.join(f'WHEN {i} THEN {value}' for i, value in enumerate(values))} END"


def _build_features_expr(pii_type: PiiType) -> str:
    """Build SQL for the active feature indices: labelers that fire, then one per categorical feature."""
    vote_exprs = [
        f"if({labeler.fires}, {i}, -1)" for i, labeler in enumerate(pii_type.labelers)
    ]
    offsets = accumulate(CATEGORICAL_FEATURES.values(), initial=len(vote_exprs))
    categorical_exprs = [
        f"int({offset} + {feature})"
        for offset, feature in zip(offsets, CATEGORICAL_FEATURES)
    ]
    return f"array_remove(array({', '.join(vote_exprs + categorical_exprs)}), -1)"


def _find_mentions(text: Column, finder_index: Column, pattern: Column) -> Column:
    """Return regex matches with their offsets, computed as prefix sums of the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            fields = alias_columns(
                finder=finder_index,
                start=end - F.length(matches[i]),
                end=end,
                text=matches[i],
                before=F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)),
                after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)),
            )
            return F.struct(*fields)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_sums(segment_lengths), build_mention)

    def build_mentions_or_empty(matches: Column) -> Column:
        mentions = let(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, mentions).otherwise(F.array())

    return let(find_matches(text, pattern), build_mentions_or_empty)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time offset lookups."""

    def rebuild_text(utf32_text: Column, merged_spans: Column) -> Column:
        def build_segment(gap: Column, span: Column) -> Column:
            byte_offset = gap["start"] * _UTF32_BYTES
            byte_length = (gap["end"] - gap["start"]) * _UTF32_BYTES
            gap_with_bom = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(utf32_text, byte_offset + 1, byte_length),
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat_ws("", F.decode(gap_with_bom, "UTF-32"), placeholder)

        return F.array_join(
            F.zip_with(
                between(merged_spans, F.length(text)), merged_spans, build_segment
            ),
            "",
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            merge_spans(spans), lambda merged: rebuild_text(utf32_text, merged)
        ),
    )
