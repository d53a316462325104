"""Filter low-quality text with a rule cascade that short-circuits at the first failed rule.

Rule order affects evaluation cost but not which texts are kept. The order is chosen by profiling each
rule's runtime and rejection count on a sample.

All metrics are 0 for null or empty text, and long texts are not truncated. Rows are evaluated independently,
regardless of id or duplicates. Other columns pass through, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.values import prevent_inlining, let
from tracelake.llm.corpus import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from tracelake.llm.expressions import (
    map_windows,
    find_matches,
    merge_spans,
    span,
    array_sum,
)

REPEAT_WINDOW_WORDS = 8
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _count_repeated_window_words(text: Column) -> Column:
    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, i - 1)["words"],
                F.get(sorted_windows, i + 1)["words"],
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        merged_spans = merge_spans(
            F.transform(starts, lambda start: span(start, start + REPEAT_WINDOW_WORDS))
        )
        return array_sum(
            F.transform(
                merged_spans, lambda interval: interval["end"] - interval["start"]
            )
        )

    def count_repeated_words(words: Column) -> Column:
        hashes = let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda word_hashes: map_windows(
                word_hashes, REPEAT_WINDOW_WORDS, F.xxhash64
            ),
        )
        windows = F.transform(
            map_windows(
                words, REPEAT_WINDOW_WORDS, lambda window: F.array_join(window, " ")
            ),
            lambda window, i: F.struct(window.alias("words"), i.alias("start")),
        )
        # Fast path: most texts have no duplicate window hashes, so the string comparison can be skipped.
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(F.sort_array(windows), count_covered_words)
        )

    return let(find_matches(text, _WORD_PATTERN), count_repeated_words)


def _count_consecutive_repeats(text: Column) -> Column:
    return let(
        find_matches(text, _WORD_PATTERN),
        lambda words: F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    )


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": _make_match_counter(_WORD_PATTERN),
    "word_chars": lambda text: F.length(text)
    - _make_match_counter(f"[{_WHITESPACE_CHARS}]")(text),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_lines": lambda text: F.size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_split_nonblank_lines(text)),
    "n_repeat_words": _count_repeated_window_words,
    "n_echoed_words": _count_consecutive_repeats,
    "n_shouted_words": _make_match_counter(r"\p{Lu}{2,}+(?!\p{Ll})"),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection rule. ``rejects`` receives a function that looks up a metric column by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


def _make_percent_rule(
    name: str, numerator: str, max_percent: int, denominator: str = "n_words"
) -> Rule:
    return Rule(
        name, lambda metric: 100 * metric(numerator) > max_percent * metric(denominator)
    )


TOO_SHORT = Rule("too_short", lambda metric: metric("n_words") < 20)
REPETITIVE = _make_percent_rule("repetitive", "n_repeat_words", 30)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    _make_percent_rule("symbols", "n_symbols", 10),
    _make_percent_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    _make_percent_rule("echoed_words", "n_echoed_words", 25),
    _make_percent_rule("shouting", "n_shouted_words", 30),
    Rule(
        "overlong_words", lambda metric: metric("word_chars") > 15 * metric("n_words")
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rule runtimes and rejection counts measured on a sample.

    Attributes:
        costs: total runtime in nanoseconds, keyed by rule name.
        outcomes: number of texts that failed each exact combination of rules.
    """

    costs: dict[str, float]
    outcomes: dict[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by how many of the remaining texts each rejects per unit of cost."""
        order: list[str] = []

        def score_rule(name: str) -> tuple[float, float]:
            rejections = [
                n
                for failed, n in self.outcomes.items()
                if name in failed and failed.isdisjoint(order)
            ]
            return sum(rejections) / max(self.costs[name], 1), -self.costs[name]

        while remaining_rules := [name for name in self.costs if name not in order]:
            order.append(max(remaining_rules, key=score_rule))
        return order


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order. A text with no words counts as too short.

    Attributes:
        reported: metrics computed for every text and included in the output. Rules reuse these values;
            any other metric is computed only for texts that reach a rule that needs it.
    """

    rules: Sequence[Rule] = STANDARD_RULES
    reported: Sequence[str] = ("n_words",)

    def profile(self, docs: DataFrame, sample_rows: int = 2_000) -> RuleProfile:
        """Run every rule on about ``sample_rows`` random texts, timing each evaluation on the executor."""
        sample = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
        trials = [
            F.struct(
                _nano_time().alias("start"),
                self._verdict(rule).alias("broken"),
                _nano_time().alias("end"),
            )
            for rule in self.rules
        ]
        trials_col = F.col("trials")
        durations_ns = [
            F.sum(trials_col[i]["end"] - trials_col[i]["start"])
            for i in range(len(trials))
        ]
        groups = (
            self._measured(sample)
            .select(prevent_inlining(F.array(*trials)).alias("trials"))
            .groupBy(F.array_compact(trials_col["broken"]).alias("broken"))
            .agg(F.count("*").alias("texts"), F.array(*durations_ns).alias("costs"))
            .collect()
        )
        return RuleProfile(
            costs={
                rule.name: sum(group.costs[i] for group in groups)
                for i, rule in enumerate(self.rules)
            },
            outcomes={frozenset(group.broken): group.texts for group in groups},
        )

    def tuned_to(self, docs: DataFrame) -> "Cascade":
        """Return a copy with the rules reordered to reduce evaluation cost on these documents."""
        rules_by_name = {rule.name: rule for rule in self.rules}
        return replace(
            self,
            rules=[rules_by_name[name] for name in self.profile(docs).best_order()],
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the reported metrics, a ``kept`` flag and ``rejected_by``, the name of the first failed rule."""
        first_failed_rule = F.coalesce(*map(self._verdict, self.rules))
        df = self._measured(docs).withColumn(
            "rejected_by", prevent_inlining(first_failed_rule)
        )
        return restore_input_columns(
            df, *self.reported, "rejected_by", kept=F.col("rejected_by").isNull()
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        metrics = [_compute_metric(name).alias(name) for name in self.reported]
        df = stash_input_columns(docs, text=text_or_empty())
        return df.select("*", F.inline(F.array(F.struct(*metrics)))) if metrics else df

    def _verdict(self, rule: Rule) -> Column:
        is_rejected = rule.rejects(
            lambda name: F.col(name) if name in self.reported else _compute_metric(name)
        )
        return F.when(is_rejected, rule.name)


def _compute_metric(name: str) -> Column:
    return METRICS[name](F.col("text")).cast("bigint")


def _nano_time() -> Column:
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
