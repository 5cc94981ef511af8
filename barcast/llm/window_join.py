"""Prefix-filtered similarity join of texts and benchmark windows, for benchmarks of any size.

Both sides are shuffled rather than collected to the driver. Every join input is staged or read
directly, so adaptive query execution can split skewed keys (a common shingle or a frequently
matched window) across tasks.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.expressions import bind
from barcast.llm.staging import Stage

# Each candidate is verified against the segment it starts in rather than the full text.
SEGMENT_WORDS = 128

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: Column) -> Column:
    """Tokenize text into runs of digits, lowercased ASCII letters and non-ASCII characters.

    Null text yields an empty array.
    """
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


class WindowJoin:
    """Match texts against the staged word windows of ``items`` (``item_id``, ``text``)."""

    def __init__(
        self,
        items: DataFrame,
        window_words: int,
        shingle_words: int,
        containment: float,
        stage: Stage,
    ):
        self._window_words = window_words
        self._shingle_words = min(shingle_words, window_words)
        self._stage = stage
        window = F.explode(_runs(extract_words(F.col("text")), window_words)).alias(
            "window"
        )
        self._item_windows = stage(items.select("item_id", window).distinct())

        words = F.split("window", " ")
        shingles = _runs(words, self._shingle_words)
        min_matches = F.greatest(
            F.ceil(F.round(containment * F.size(shingles), 9)), F.lit(1)
        )
        windows_df = self._item_windows.select("window").distinct()
        window_shingles_df = windows_df.select(
            "window",
            F.size(words).alias("length"),
            min_matches.alias("needed"),
            (F.size(shingles) - min_matches + 1).alias("prefix"),
            F.posexplode(shingles).alias("position", "shingle"),
        )
        self._members = stage(
            window_shingles_df.withColumn("shingle", F.xxhash64("shingle"))
        )

    def overlaps(self, texts_df: DataFrame) -> DataFrame:
        """Return ``number``, ``hit_words`` and ``items`` for each text that matches a window."""
        texts_df = texts_df.select(
            "number", extract_words(F.col("text")).alias("words")
        )
        matches_df = self._stage(
            self._verified(self._stage(self._candidates(texts_df)), texts_df)
        )
        word = F.explode(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        ).alias("word")
        windows_df = self._stage(matches_df.select("number", "window").distinct())
        items_df = windows_df.join(self._item_windows, "window").select(
            "number", "item_id"
        )
        hits_df = matches_df.select("number", word).unionByName(
            items_df, allowMissingColumns=True
        )
        return hits_df.groupBy("number").agg(
            F.collect_set("word").alias("hit_words"),
            F.collect_set("item_id").alias("items"),
        )

    def _candidates(self, texts_df: DataFrame) -> DataFrame:
        """Find text spans that contain one of a window's rarest shingles at the same position."""
        vocabulary_df = self._stage(self._members.select("shingle").distinct())
        shared_df = self._stage(
            self._shingles(texts_df).join(vocabulary_df, "shingle", "semi")
        )
        frequency_df = self._stage(shared_df.groupBy("shingle").count())
        rarest_first = Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "position"
        )
        with_counts_df = self._stage(
            self._members.join(frequency_df, "shingle", "left")
        )
        ranked_df = with_counts_df.withColumn("rank", F.row_number().over(rarest_first))
        prefixes_df = self._stage(
            ranked_df.filter("rank <= prefix AND count IS NOT NULL")
        )
        start = F.col("place") - F.col("position")
        return (
            shared_df.join(prefixes_df, "shingle")
            .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
            .select("number", start.alias("start"), "window", "length", "needed")
        )

    def _shingles(self, texts_df: DataFrame) -> DataFrame:
        """Hash the shingle at each word offset (``place``).

        Also emits narrower shingles to match items that are shorter than one shingle.
        """
        short_df = self._members.filter(F.col("length") < self._shingle_words)
        widths = [
            self._shingle_words,
            *short_df.agg(F.collect_set("length")).first()[0],
        ]

        def hash_shingles(words: Column, width: int) -> Column:
            return F.transform(
                _runs(words, width),
                lambda ngram, offset: F.struct(
                    F.xxhash64(ngram).alias("shingle"),
                    offset.alias("place"),
                    F.size(words).alias("n_words"),
                ),
            )

        shingles = bind(
            F.col("words"), lambda w: F.concat(*(hash_shingles(w, n) for n in widths))
        )
        return texts_df.select("number", F.inline(shingles))

    def _verified(self, candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Keep candidates that meet the containment threshold, comparing shingles as strings."""
        span = SEGMENT_WORDS + self._window_words - 1

        def split_into_segments(words: Column) -> Column:
            starts = F.sequence(F.lit(0), F.size(words), F.lit(SEGMENT_WORDS))
            return F.transform(
                starts, lambda i: F.array_join(F.slice(words, i + 1, span), " ")
            )

        segments_df = texts_df.select(
            "number",
            F.posexplode(bind(F.col("words"), split_into_segments)).alias(
                "segment", "text"
            ),
        )
        candidate = F.slice(
            F.split("text", " "), F.col("start") % SEGMENT_WORDS + 1, F.col("length")
        )
        actual, expected = (
            _runs(w, self._shingle_words) for w in (candidate, F.split("window", " "))
        )
        matches = F.filter(
            F.zip_with(actual, expected, lambda x, y: x == y), lambda eq: eq
        )
        return (
            candidates_df.withColumn(
                "segment", F.floor(F.col("start") / SEGMENT_WORDS).cast("int")
            )
            .join(segments_df, ["number", "segment"])
            .filter(F.size(matches) >= F.col("needed"))
            .select("number", "start", "length", "window")
        )


def _runs(words: Column, width: int) -> Column:
    """Return space-joined n-grams of ``width`` words. A shorter, non-empty input yields one."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        ngrams = F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )
        return F.when(F.size(tokens) > 0, ngrams).otherwise(tokens)

    return bind(words, build_ngrams)
