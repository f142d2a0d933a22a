"""Helpers for building small test corpora. All text, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.corpus import SCHEMAS
from tests.support import create_arrow_table, create_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "place",
    "spans",
    "size",
    "number",
    "content",
    "count",
    "block",
    "token",
    "value",
    "score",
    "label",
    "number_part",
    "n_words",
    "with.dot",
    "_salt",
    "toxic",
    "host",
    "address",
    "rule",
)


def generate_text(
    num_words: int, seed: object = 0, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "12 ?",
        "É😀\x00\u00a0x",
        generate_text(30_000, "long"),
        "z" * 200_000,
        "1 " * 30_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id - 1, generate_text(30, "repeated"))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id - 1, generate_text(30, "other")),
        (None, generate_text(30, "unnamed")),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    docs = create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet. Rows are padded with nulls, and omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            (*row, *[None] * (schema.count(",") + 1 - len(row)))
            for row in tables.get(name, [])
        ]
        pq.write_table(create_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngrams(words: Sequence[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
