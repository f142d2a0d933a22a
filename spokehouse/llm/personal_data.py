"""Detect personal identifiers (PII) by bootstrapping from well-formed ones (Agichtein and Gravano, 2000).

A mention is any long number, address or code. Its patterns combine the surrounding words with its shape, such as
``me at <number>``. Mentions that pass format validation are seeds. In the bipartite graph of patterns and values, a
pattern's confidence for a kind comes from the values of that kind it matches. Confidence then propagates to its other
values, and from those to further patterns. All steps are DataFrame operations, and detection shuffles no documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.llm.corpus import row_key, select_texts, sanitised_text
from spokehouse.llm.expressions import all_matches
from spokehouse.llm.identifiers import (
    matches_identifier_format,
    detect_identifier_kind,
    matches_with_offsets,
    replace_spans,
    make_span,
    well_formed_spans,
)
from spokehouse.operators.frames import create_empty_df, with_columns_once
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import ScratchDir, materialize

AT = r"(?:@|\x20?[\[(]at[\])]\x20?)"
DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
MENTION_PATTERNS = {
    "address": rf"(?<![._%+-])[\p{{L}}\p{{N}}._%+-]++{AT}[\p{{L}}\p{{N}}-]++(?:{DOT}[\p{{L}}\p{{N}}-]++)*+",
    "number": r"[+(]?[0-9](?:(?:[\x20.-]|\x20?\(|\)[\x20-]?)?[0-9]){6,}+",
    "code": r"(?<![_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_-]{5,}+",
}
MENTION = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(MENTION_PATTERNS.values())})"

# Matches every text that contains a mention or a well-formed identifier.
MENTION_PREFILTER = r"[0-9@(\[]"

CONTEXT_WORD = r"\p{L}+|[:=#\n]"
CONTEXT_CHARS = 80


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control how far confidence propagates from the seeds.

    A pattern's confidence for a kind is the summed confidence of its distinct values of that kind, divided by the sum
    of its total value count and the smoothing term ``doubt``. Patterns that reach ``min_confidence`` are trusted.
    ``hops`` is the maximum number of patterns between a seed and a discovered value, which limits semantic drift.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    hops: int = 3


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``(doc_id, well_formed, spans, row_key)`` for each row.

    Both lists hold ``(start, rank, kind, end, confidence)`` with code point offsets, sorted by start and kind.
    ``spans`` adds the discovered identifiers to the ``well_formed`` ones; every occurrence of a discovered value is
    included. A value that matches a format but fails validation, such as an invalid card number, lowers the
    confidence of its patterns and is never discovered. ``known_values`` can supply extra ``(value, kind)`` seeds,
    such as a few employee IDs.

    Null or empty texts get empty lists. Duplicate rows each get their spans, but add no extra support to a pattern.
    """
    text = F.col("text")
    detections = F.struct(
        well_formed_spans(text).alias("well_formed"),
        _extract_mentions(text).alias("mentions"),
    )
    scanned_df = select_texts(docs).select(
        "doc_id",
        row_key().alias("row_key"),
        F.when(text.rlike(MENTION_PREFILTER), detections).alias("found"),
    )
    detections_df = materialize(scanned_df)

    mentions = detections_df.select("row_key", F.inline("found.mentions"))
    pii_mentions = lookup_join(
        mentions, discover_values(mentions, known_values, settings), ["value"]
    )
    span_set = F.collect_set(
        make_span(F.col("start"), F.col("end"), F.col("kind"), F.col("confidence"))
    )
    discovered_df = pii_mentions.groupBy("row_key").agg(span_set.alias("discovered"))

    well_formed_df = detections_df.select(
        "doc_id",
        "row_key",
        F.coalesce("found.well_formed", F.array()).alias("well_formed"),
    )
    spans = F.sort_array(F.concat("well_formed", F.coalesce("discovered", F.array())))
    joined_df = lookup_join(well_formed_df, discovered_df, ["row_key"], "left")
    return joined_df.select("doc_id", "well_formed", spans.alias("spans"), "row_key")


def redact_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "spans")
    pii_df = find_personal_data(docs, known_values, settings).filter(
        F.size("spans") > 0
    )
    lookup_df = materialize(
        pii_df.select("row_key", "spans").distinct().toDF(key_col, spans_col)
    )
    redacted_text = F.when(
        F.col(spans_col).isNotNull(), replace_spans(sanitised_text(), F.col(spans_col))
    ).otherwise(F.col("text"))
    joined_df = lookup_join(
        docs.withColumn(key_col, row_key()), lookup_df, [key_col], "left"
    )
    return joined_df.withColumn("text", redacted_text).select(
        *map(column, docs.columns)
    )


def discover_values(
    mentions: DataFrame,
    known_values: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``(value, kind, confidence)`` for ``known_values`` and values discovered in ``(value, patterns)`` rows."""
    spark = mentions.sparkSession
    extra_seeds = (
        create_empty_df(spark, "value string, kind string")
        if known_values is None
        else known_values.dropna(subset=["value", "kind"])
    )
    extra_seeds = extra_seeds.groupBy("value").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )

    with ScratchDir(spark) as scratch:
        edges = scratch.store(
            mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
        )
        value = F.col("value")
        format_checks = {
            "kind": detect_identifier_kind(value),
            "is_formatted": matches_identifier_format(value),
        }
        values = scratch.store(
            with_columns_once(edges.select("value").distinct(), format_checks)
        )
        seeds = values.dropna(subset="kind").select(
            "value", "kind", F.lit(1.0).alias("confidence")
        )
        extra_seeds = extra_seeds.join(seeds, "value", "left_anti")
        candidates = values.filter(
            F.col("kind").isNull() & ~F.col("is_formatted")
        ).join(extra_seeds, "value", "left_anti")
        candidate_edges = scratch.store(
            lookup_join(edges, candidates.select("value"), ["value"])
        )

        discovered_df, count = extra_seeds.limit(0), 0
        for _ in range(settings.hops):
            patterns = trusted_patterns(
                edges, seeds.union(extra_seeds).union(discovered_df), settings
            )
            trusted_edges = lookup_join(candidate_edges, patterns, ["pattern"])
            best_matches = trusted_edges.groupBy("value").agg(
                F.max(F.struct("confidence", "kind")).alias("best")
            )
            discovered_df = scratch.store(
                best_matches.select("value", "best.kind", "best.confidence")
            )
            previous_count, count = count, discovered_df.count()
            if count == previous_count:
                break
        return materialize(extra_seeds.union(discovered_df))


def trusted_patterns(
    edges: DataFrame,
    values: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return ``(pattern, kind, confidence)`` for patterns that meet the confidence threshold.

    ``edges`` holds distinct ``(pattern, value)`` rows, and ``values`` holds ``(value, kind, confidence)`` rows.
    """
    # Decimal sums are order-independent, so the result is deterministic for patterns right at the threshold.
    support = F.sum(F.col("confidence").cast("decimal(7,6)")).alias("support")
    labelled_edges = lookup_join(edges, values, ["value"], "left")
    kind_stats = labelled_edges.groupBy("pattern", "kind").agg(
        support, F.count("*").alias("n")
    )
    top_kinds = kind_stats.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"), F.sum("n").alias("n")
    )
    confidence = F.col("best.support").cast("double") / (F.col("n") + settings.doubt)
    scored_df = top_kinds.select("pattern", "best.kind", confidence.alias("confidence"))
    return scored_df.filter(F.col("confidence") >= settings.min_confidence)


def _extract_mentions(text: Column) -> Column:
    """Return a text's mentions as ``(start, end, value, patterns)``."""

    def build_patterns(match: Column) -> Column:
        def get_word(words: Column, position: int) -> Column:
            return F.coalesce(F.try_element_at(words, F.lit(position)), F.lit("\n"))

        left_context = all_matches(
            F.lower(F.right(match["before"], F.lit(CONTEXT_CHARS))), CONTEXT_WORD
        )
        right_context = all_matches(
            F.lower(F.left(match["after"], F.lit(CONTEXT_CHARS))), CONTEXT_WORD
        )
        placeholder = F.coalesce(
            *(
                F.when(match["value"].rlike(rf"\A{regex}"), f"<{name}>")
                for name, regex in MENTION_PATTERNS.items()
            )
        )
        return F.array(
            F.concat_ws(
                " ", get_word(left_context, -2), get_word(left_context, -1), placeholder
            ),
            F.concat_ws(
                " ", get_word(left_context, -1), placeholder, get_word(right_context, 1)
            ),
        )

    def build_mention(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("start", "end", "value"))
        return F.struct(*fields, build_patterns(match).alias("patterns"))

    return F.transform(matches_with_offsets(text, MENTION), build_mention)
