"""Queries that run each operator on a folder's corpus tables with production settings and return a flat report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import quality, urls
from spokehouse.llm.corpus import in_fold, read_table
from spokehouse.llm.decontamination import find_leaks
from spokehouse.llm.expressions import join_sorted_distinct
from spokehouse.llm.identifiers import FORMATS
from spokehouse.llm.jaccard import cluster_near_duplicates
from spokehouse.llm.language import fit_language_model, identify_languages
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.packing import assemble_sequences, pack_pieces
from spokehouse.llm.personal_data import find_personal_data
from spokehouse.llm.sharding import assign_shards
from spokehouse.llm.tokens import tokenize_into_pieces
from spokehouse.llm.toxicity import fit_toxicity_model, score_toxicity

SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Score for a licence mentioned only by name. Quoting its notice raises the score to at most 1.
NAMED_LICENSE_SCORE = 0.5

TOXICITY_THRESHOLD = 0.7

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the site ``rule`` matching its URL, falling back to a blocklist ``pattern``."""
    rules = [
        *(urls.site_rule(*rule) for rule in SITE_RULES),
        *urls.default_block_rules(),
    ]
    classified = urls.classify_urls(
        read_table(spark, folder, "pages"), urls.rule_table(spark, rules)
    )
    site_rule, pattern = (
        F.when(F.col("is_site") == is_site, F.col("rule")) for is_site in (True, False)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions a licence (the base matches), and all licences it mentions or quotes."""
    mentions = F.col("mentions.label")
    notices = F.col("notices.label")
    notice_score = (1 - NAMED_LICENSE_SCORE) * F.coalesce(
        F.array_max("notices.coverage"), F.lit(0.0)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        join_sorted_distinct(mentions).alias("base_labels"),
        join_sorted_distinct(F.concat(mentions, notices)).alias("labels"),
        F.when(
            F.size(mentions) + F.size(notices) > 0, NAMED_LICENSE_SCORE + notice_score
        )
        .otherwise(0.0)
        .alias("score"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's well-formed PII spans, and list all detected spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("well_formed", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, FORMATS),
        F.sha2(format_spans("well_formed"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a third of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its connected component of near-duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's size, checksum and position in shards balanced by row count. Null text counts as empty."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics, whether it fails on length or repetition, and whether it passes all rules."""
    assessed = quality.assess_documents(read_table(spark, folder, "documents"))
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < quality.MIN_WORDS) | quality.exceeds_repetition_limit(
        n_repeated, n_words
    )
    return assessed.select(
        *assessed.drop("kept").columns, base_failed.alias("base_failed"), "kept"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a benchmark n-gram, and hash the ids of the matching items."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packing_manifest(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each piece's ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
