"""Detect and remove benchmark contamination in training data.

The benchmark's word n-grams are hashed and broadcast. Each document n-gram is looked up map-side, and hash
matches are verified word by word, so only verified matches are shuffled. If the benchmark is too large to
broadcast, the lookup falls back to a shuffle join with the same result.

Null and empty texts have no words and are never contaminated; long texts are not truncated. Duplicate rows
and rows without an id are evaluated by their text. Other columns pass through, and empty input produces
empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import prevent_inlining, let
from tracelake.llm.corpus import (
    get_stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_digest,
    text_or_empty,
)
from tracelake.llm.expressions import (
    ascii_lower,
    between,
    map_windows,
    indices,
    find_matches,
    merge_spans,
    span,
    array_sum,
)
from tracelake.operators.keyed import broadcast_if_small, join_skewed

# Words are separated by non-alphanumeric ASCII characters. They are listed individually because
# Java's regex engine tests a character list with one lookup but checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_START_PATTERN = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"


@dataclass(frozen=True)
class Decontaminator:
    """Finds document passages that match a benchmark, ignoring ASCII punctuation and case.

    A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
    shorter. A document word counts as a hit if it lies inside an occurrence of a window.

    Attributes:
        benchmark: items with ``item_id`` and ``text``. Items without words produce no windows. Items with a
            null id still match but are omitted from ``item_ids``, and duplicate items are listed once.
        max_hit_percent: a document with hits is contaminated if they cover at least this percentage of its words.
    """

    benchmark: DataFrame
    window_words: int = 13
    max_hit_percent: int = 5

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), sorted ``item_ids`` and ``contaminated``."""
        return restore_input_columns(
            self._scanned(docs),
            "n_words",
            "n_hit",
            "hit_spans",
            "item_ids",
            "contaminated",
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        return restore_input_columns(self._scanned(docs).filter(~F.col("contaminated")))

    def remove_spans(
        self, docs: DataFrame, drop_contaminated: bool = False
    ) -> DataFrame:
        """Remove matched words and their trailing separators from each text, preserving nulls."""
        scanned = self._scanned(docs)
        if drop_contaminated:
            scanned = scanned.filter(~F.col("contaminated"))
        text = get_stashed_column("text")
        cleaned = F.when(
            F.col("n_hit") > 0, _remove_word_spans(text, F.col("hit_spans"))
        ).otherwise(text)
        return restore_input_columns(scanned, text=cleaned)

    def _scanned(self, docs: DataFrame) -> DataFrame:
        # Key hits by text digest rather than by id, so duplicates are combined before the shuffle.
        df = stash_input_columns(docs, text=text_or_empty(), digest=text_digest())
        hits = broadcast_if_small(self._hits(df))
        n_words, n_hit = F.col("n_words"), F.col("n_hit")
        df = df.withColumn(
            "n_words", F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint")
        )
        return (
            join_skewed(df, hits, ["digest"], "left")
            .withColumns(
                {
                    name: F.coalesce(name, F.array())
                    for name in ("hit_spans", "item_ids")
                }
            )
            .withColumn(
                "n_hit",
                array_sum(
                    F.transform("hit_spans", lambda hit: hit["end"] - hit["start"])
                ),
            )
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= self.max_hit_percent * n_words),
            )
        )

    def _hits(self, df: DataFrame) -> DataFrame:
        """Return ``hit_spans`` and ``item_ids`` per ``digest`` for texts with at least one match."""
        windows = self._windows()
        # At each position, check only the lengths of the windows that start with that word.
        first_word_hash = F.xxhash64(F.col("window")[0]).alias("opening")
        window_lengths = windows.select(
            first_word_hash, F.size("window").alias("length")
        )
        words = F.col("words")
        offset = F.col("at")
        length = F.col("length")
        positions = (
            df.select(
                "digest", prevent_inlining(_tokenize(F.col("text"))).alias("words")
            )
            .withColumn("at", F.explode(indices(F.size(words))))
            .select(
                "digest",
                "at",
                F.xxhash64(words[offset]).alias("opening"),
                F.slice(words, offset + 1, self.window_words).alias("ahead"),
            )
        )
        candidates = join_skewed(
            positions, broadcast_if_small(window_lengths.distinct()), ["opening"]
        )
        candidates = candidates.withColumn(
            "hash", F.xxhash64(F.slice("ahead", 1, length))
        )
        hash_matches = join_skewed(candidates, broadcast_if_small(windows), ["hash"])
        verified = hash_matches.filter(
            F.forall(indices(length), lambda k: F.get("ahead", k) == F.get("window", k))
        )
        return (
            verified.filter(F.size("window") == length)
            .groupBy("digest")
            .agg(
                merge_spans(F.collect_set(span(offset, offset + length))).alias(
                    "hit_spans"
                ),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set("item_ids")))
                ).alias("item_ids"),
            )
        )

    def _windows(self) -> DataFrame:
        """Return each distinct benchmark ``window`` with its ``hash`` and the ``item_ids`` that contain it."""

        def build_windows(words: Column) -> Column:
            is_short = F.size(words).between(1, self.window_words - 1)
            sliding_windows = map_windows(
                words, self.window_words, lambda window: window
            )
            return F.when(is_short, F.array(words)).otherwise(sliding_windows)

        windows = F.explode(let(_tokenize(text_or_empty()), build_windows)).alias(
            "window"
        )
        return (
            self.benchmark.select("item_id", windows)
            .groupBy("window")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .withColumn("hash", F.xxhash64("window"))
        )


def _tokenize(text: Column) -> Column:
    return find_matches(ascii_lower(text), _WORD_PATTERN)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(parts: Column) -> Column:
        remaining = F.transform(
            between(spans, F.size(parts) - 1),
            lambda gap: F.array_join(
                F.slice(parts, gap["start"] + 2, gap["end"] - gap["start"]), ""
            ),
        )
        return F.concat(F.substr(parts[0], F.lit(2)), F.array_join(remaining, ""))

    # Prepend a separator so part 0 is the text before the first word and part k + 1 starts with word k.
    return let(
        F.split(F.concat(F.lit(" "), text), _WORD_START_PATTERN), concat_remaining
    )
