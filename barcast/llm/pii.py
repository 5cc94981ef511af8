"""Detect and redact PII with weak supervision, using only built-in Spark functions."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm import label_model
from barcast.llm.expressions import bind, prefix_scan
from barcast.llm.pii_labelers import (
    KINDS,
    find_candidate_spans,
    shape_features,
    labeler_votes,
)


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier with estimated labeler ``accuracies`` and fitted ``coefficients``."""

    accuracies: dict[str, float]
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit the classifier on all candidate spans in ``text``, without ground-truth labels.

        Expectation-maximisation estimates each labeler's accuracy from labeler agreement and
        converts the votes to soft labels, which are used to train a logistic regression. Feature
        patterns are weighted by log count so that boilerplate does not dominate training.
        If there are no candidates, the classifier accepts only valid spans.
        """
        span = F.col("span")
        vote_cols = labeler_votes(span)
        shape_cols = shape_features(span)
        features = {**vote_cols, **shape_cols}
        spans = docs.select(
            F.explode(find_candidate_spans(F.coalesce("text", F.lit("")))).alias("span")
        )
        # Safe to collect at any corpus size: one row per combination of a fixed set of ternary features.
        pattern_counts = spans.groupBy(
            F.array(*features.values()).alias("pattern")
        ).count()
        matrix = np.array(
            sorted([*pattern, count] for pattern, count in pattern_counts.collect()),
            float,
        )
        matrix = matrix.reshape(-1, len(features) + 1)
        matrix = matrix[matrix[:, : len(vote_cols)].any(axis=1)]
        feature_values = matrix[:, :-1]
        votes = matrix[:, : len(vote_cols)]
        counts = matrix[:, -1]
        accuracies = label_model.estimate_accuracies(votes, counts)
        soft_labels = label_model.posterior(votes, accuracies)
        coefficients = label_model.fit_logistic(
            feature_values, soft_labels, np.log1p(counts)
        )
        return cls(
            dict(zip(vote_cols, accuracies.tolist())),
            dict(zip(features, coefficients.tolist())),
        )

    def spans(self, text: Column, min_probability: float = 0.6) -> Column:
        """Return PII spans sorted by start and kind, or an empty array for null or empty text.

        A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and ``valid``.
        Valid spans (email addresses, IPv4 addresses, card numbers that pass the Luhn check and
        international phone numbers) are always returned. Other candidates are included if they
        score at least ``min_probability`` and are not nested in an earlier span.
        """
        min_log_odds = math.log(min_probability / (1 - min_probability))

        def is_accepted(span: Column) -> Column:
            features = {**labeler_votes(span), **shape_features(span)}
            log_odds = sum(
                features[name] * weight for name, weight in self.coefficients.items()
            )
            return span.valid | (log_odds >= min_log_odds)

        def add_sort_key(span: Column) -> Column:
            rank = F.array_position(F.lit(list(KINDS)), span.kind).alias("rank")
            other_fields = [span[name].alias(name) for name in ("end", "kind", "valid")]
            return F.struct(span.start.alias("start"), rank, *other_fields)

        def drop_nested_spans(spans: Column) -> Column:
            filtered_spans = bind(
                _running_max_ends(spans),
                lambda max_ends: F.filter(
                    spans, lambda span, i: span.valid | (span.end > max_ends[i])
                ),
            )
            return F.transform(filtered_spans, lambda span: span.dropFields("rank"))

        accepted = F.filter(
            find_candidate_spans(F.coalesce(text, F.lit(""))), is_accepted
        )
        return bind(
            F.sort_array(F.transform(accepted, add_sort_key)), drop_nested_spans
        )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, fitting a classifier on ``docs`` by default.

    Ids are only passed through, so null ids and duplicate rows get no special handling.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.select("doc_id", classifier.spans(F.col("text")).alias("spans"))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a marker for its kind, such as ``[EMAIL]``.

    Overlapping spans become one marker. Null text stays null, and other columns are unchanged.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    text = F.col("text")

    def redact(spans: Column) -> Column:
        redacted_text = bind(
            F.split(text, ""),
            lambda characters: bind(
                _running_max_ends(spans),
                lambda max_ends: _mask_spans(characters, spans, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    return docs.withColumn("text", bind(classifier.spans(text), redact))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans.end), F.greatest)


def _mask_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def build_masked_segment(span: Column, i: Column) -> Column:
        marker = F.format_string("[%s]", F.upper(span.kind))
        return F.when(
            span.start >= max_ends[i],
            F.concat(slice_text(max_ends[i], span.start), marker),
        )

    suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
    return F.concat(F.array_join(F.transform(spans, build_masked_segment), ""), suffix)
