"""Document language identification using a byte-level recurrent network."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm import gru
from barcast.llm.words import apply_to_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Length of the training excerpt taken from each sampled text, at an offset derived from its hash.
EXCERPT_CHARS = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over ``languages``; ``network`` is None if no language was learned."""

    languages: tuple[str, ...]
    network: gru.ByteGRU | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = 20_000,
        units: int = 8,
        steps: int = 300,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang`` of at most ``sample_rows`` rows, balanced by language.

        Rows with a null language or no letters are excluded, and duplicates count once. Sampling
        is content-based and independent of row order and partitioning. Increase ``units`` and
        ``steps`` for many or closely related languages.
        """
        sample = _sample(
            labelled_df.select("lang", "text").dropna(subset="lang"), sample_rows
        )
        if not sample.num_rows:
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        return cls(
            tuple(languages), gru.train(sample["excerpt"], labels, units, steps, seed)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the mean probability over all bytes.

        Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
        learned. Ties are broken by language name. Existing ``lang_pred`` and ``score`` columns are
        overwritten, and all other columns pass through unchanged. Does not shuffle.
        """
        scored = self._judged(docs)
        row = (
            F.col("row")
            .withField("lang_pred", scored.lang)
            .withField("score", scored.score)
        )
        return scored.select(row.alias("row")).select("row.*")

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all learned languages. If none were learned, no language can be
        ruled out, so only texts without letters are dropped.
        """
        if self.network is None:
            return docs.filter(_has_letter(F.col("text")))
        is_allowed = F.col("lang").isin(
            *(self.languages if languages is None else languages)
        )
        return (
            self._judged(docs)
            .filter(is_allowed & (F.col("score") >= min_score))
            .select("row.*")
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        text = F.when(_has_letter(F.col("text")), F.col("text"))
        prediction = apply_to_texts(
            self._best, text, "struct<lang: string, score: double>"
        )
        scored = docs.select(F.struct("*").alias("row"), prediction.alias("guess"))
        return scored.select("row", "guess.*")

    def _best(self, texts: pa.Array) -> pa.Array:
        # Class 0 (undetermined) has probability 0, so argmax selects it only for unscored texts.
        probabilities = np.zeros((len(texts), 1))
        if self.network is not None:
            probabilities = np.hstack([probabilities, self.network.label_texts(texts)])
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, probabilities.max(axis=1)], ["lang", "score"]
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample(labelled_df: DataFrame, max_rows: int) -> pa.Table:
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([max_rows / len(counts) / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    sample_key = (
        F.pmod(F.xxhash64("text"), 1 << 48) / (1 << 48) / fractions[F.col("lang")]
    )
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    )
    excerpt = F.substr("text", start + 1, F.lit(EXCERPT_CHARS))
    sampled = labelled_df.filter((sample_key < 1) & _has_letter(F.col("text")))
    sampled = sampled.select(
        sample_key.alias("draw"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return sampled.orderBy("draw", "lang").limit(max_rows).toArrow()
