"""Document quality filters, applied as a cascade that short-circuits on the first failed rule.

Each rule's cost and rejection rate are profiled on a sample, and the rules with the most rejections per unit of
time run first. The order affects only the cost and which failed rule is reported, never which rows pass.
All rules are column expressions, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import sanitised_text
from spokehouse.llm.expressions import all_matches, let
from spokehouse.operators.frames import with_columns_once
from spokehouse.sources.scratch import ScratchDir

# A rule is a predicate on a non-null text column; true means the document is rejected.
Rule = Callable[[Column], Column]

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.25
MAX_REPEATED_LINE_SHARE = 0.5
MAX_CAPITAL_SHARE = 0.6
MIN_LETTER_SHARE = 0.5
MAX_GARBLED_SHARE = 0.05
MEAN_WORD_LENGTHS = (2, 25)

SAMPLE_ROWS = 2000

# Prefix length to scan per uppercase letter. Typical text has enough lowercase letters there to skip a full scan.
PREFILTER_CHARS_PER_CAPITAL = 3


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return all_matches(text, r"\S+")


def symbol_count(text: Column) -> Column:
    """Count the symbols typical of menus, markup and spam."""
    return F.regexp_count(text, F.lit(SYMBOL))


def repeated_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(_non_blank_lines(text), _count_duplicates)


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by any occurrence of a repeated word 8-gram.

    Comparing n-gram hashes rules out most texts. The n-grams are only sorted and compared if two hashes match.
    """

    def map_ngrams(key_fn: Callable[[list[Column], Column], Column]) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
        return F.transform(
            starts,
            lambda start: key_fn(
                [words[start + i] for i in range(WINDOW_WORDS)], start
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    hashes = map_ngrams(lambda ngram, _start: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda ngram, start: F.struct(
            F.concat_ws(" ", *ngram).alias("words"), start.alias("start")
        )
    )
    all_unique = (F.size(words) <= WINDOW_WORDS) | (let(hashes, _count_duplicates) == 0)
    return F.when(all_unique, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of a text's word, character, symbol and repetition counts."""

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": symbol_count(text),
            "n_dup_lines": repeated_line_count(text),
            "n_repeat_words": repeated_word_count(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_statistics)


def exceeds_repetition_limit(n_repeated: Column, n_words: Column) -> Column:
    """Return whether repeated words exceed ``MAX_REPEATED_PERCENT`` of the word count."""
    return 100 * n_repeated.cast("bigint") > MAX_REPEATED_PERCENT * n_words.cast(
        "bigint"
    )


def _is_too_short(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")


def _is_repetitive(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: exceeds_repetition_limit(
            repeated_word_count(words), F.size(words)
        ),
    )


def _has_excess_symbols(text: Column) -> Column:
    return let(
        symbol_count(text),
        lambda n_symbols: _exceeds_symbol_ratio(n_symbols, F.size(split_words(text))),
    )


def _exceeds_symbol_ratio(n_symbols: Column, n_words: Column) -> Column:
    return (n_symbols > 0) & (n_symbols > MAX_SYMBOLS_PER_WORD * n_words)


def _has_excess_repeated_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines)
        > MAX_REPEATED_LINE_SHARE * F.size(lines),
    )


def _has_excess_capitals(text: Column) -> Column:
    def exceeds_limit(n_capitals: Column) -> Column:
        def exceeds_ratio(segment: Column) -> Column:
            return (
                1 - MAX_CAPITAL_SHARE
            ) * n_capitals > MAX_CAPITAL_SHARE * _count_characters(
                segment, r"\p{Ll}\p{Lo}"
            )

        return exceeds_ratio(
            F.left(text, PREFILTER_CHARS_PER_CAPITAL * n_capitals)
        ) & exceeds_ratio(text)

    return let(_count_characters(text, r"\p{Lu}"), exceeds_limit)


def _has_too_few_letters(text: Column) -> Column:
    n_non_letters = _count_characters(text, r"^\p{L}\p{M}\s")
    return n_non_letters > (1 - MIN_LETTER_SHARE) * F.length(text)


def _has_abnormal_word_length(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: _is_mean_length_out_of_range(
            F.length(F.concat_ws("", words)), F.size(words)
        ),
    )


def _is_mean_length_out_of_range(n_chars: Column, n_words: Column) -> Column:
    return ~let(
        F.try_divide(n_chars, n_words), lambda mean: mean.between(*MEAN_WORD_LENGTHS)
    )


def _is_garbled(text: Column) -> Column:
    return _count_characters(
        text, r"\x00-\x08\x0E-\x1F\ufffd"
    ) > MAX_GARBLED_SHARE * F.length(text)


LENGTH_AND_REPETITION_RULES: Mapping[str, Rule] = {
    "too_short": _is_too_short,
    "repetitive": _is_repetitive,
}
STYLE_RULES: Mapping[str, Rule] = {
    "symbols": _has_excess_symbols,
    "repeated_lines": _has_excess_repeated_lines,
    "capitals": _has_excess_capitals,
    "few_letters": _has_too_few_letters,
    "word_length": _has_abnormal_word_length,
    "garbled": _is_garbled,
}
RULES: Mapping[str, Rule] = {**LENGTH_AND_REPETITION_RULES, **STYLE_RULES}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    name: str
    rejection_rate: float
    nanoseconds: float

    @property
    def rejections_per_nanosecond(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and return estimates ranked by rejections per unit time.

    Rules that reject nothing in the sample come last, in ascending order of cost.
    """

    def profile_rule(rule: Rule, text: Column) -> Column:
        def now_ns() -> Column:
            return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
                "bigint"
            )

        return F.struct(
            now_ns().alias("began"),
            rule(text).eqNullSafe(True).alias("rejects"),
            now_ns().alias("ended"),
        )

    sample = _sample(docs, sample_rows)
    trials = let(
        sanitised_text(),
        lambda text: F.array(*(profile_rule(rule, text) for rule in rules.values())),
    )
    rule_metrics = (
        sample.select(F.posexplode_outer(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(
            F.avg(F.col("trial.rejects").cast("int")),
            F.avg(F.col("trial.ended") - F.col("trial.began")),
        )
    )
    metrics_by_index = {index: metrics for index, *metrics in rule_metrics.collect()}
    estimates = [
        RuleEstimate(name, *metrics_by_index.get(index, (0.0, 0.0)))
        for index, name in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejections_per_nanosecond,
            estimate.nanoseconds,
        ),
    )


def first_failed_rule(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> Column:
    """Plan a cascade for ``docs`` and return a column with the name of each row's first failed rule, or null."""
    rule_order = [estimate.name for estimate in plan_cascade(docs, rules, sample_rows)]
    return let(
        sanitised_text(),
        lambda text: F.coalesce(
            *(F.when(rules[name](text), name) for name in rule_order)
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, preserving duplicates and all columns.

    The default rules reject null and empty texts as too short and set no maximum length.
    """
    return docs.filter(first_failed_rule(docs, rules, sample_rows).isNull())


def assess_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return each row's ``doc_id``, its :func:`text_statistics`, and whether it passes the default rules (``kept``).

    Rules that need only those statistics reuse them instead of rescanning the text, and are profiled that way.
    A null or empty text has counts of 0 and is rejected. Rows are not deduplicated.
    """

    def add_statistics(df: DataFrame) -> DataFrame:
        return with_columns_once(df, {"counts": let(sanitised_text(), text_statistics)})

    texts = docs.select("doc_id", "text")
    counts = F.col("counts")
    count_based_rules = {
        "too_short": lambda _text: counts["n_words"] < MIN_WORDS,
        "repetitive": lambda _text: exceeds_repetition_limit(
            counts["n_repeat_words"], counts["n_words"]
        ),
        "symbols": lambda _text: _exceeds_symbol_ratio(
            counts["n_symbols"], counts["n_words"]
        ),
        "word_length": lambda _text: _is_mean_length_out_of_range(
            counts["word_chars"], counts["n_words"]
        ),
    }
    with ScratchDir(docs.sparkSession) as scratch:
        sample = scratch.store(add_statistics(_sample(texts, sample_rows)))
        failed_rule = first_failed_rule(
            sample, {**RULES, **count_based_rules}, sample_rows
        )
    return add_statistics(texts).select(
        "doc_id", "counts.*", failed_rule.isNull().alias("kept")
    )


def _sample(docs: DataFrame, n_rows: int) -> DataFrame:
    return docs.sample(fraction=min(1.0, n_rows / max(docs.count(), 1)), seed=0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_characters(text: Column, char_class: str) -> Column:
    """Count the characters matching a regex character class, given without its brackets."""
    return F.length(F.concat_ws("", all_matches(text, f"[{char_class}]+")))
