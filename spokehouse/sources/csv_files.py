"""CSV reading. The read strategy depends on file content, never on file size.

Spark splits a file across tasks at line boundaries, which is incorrect if a quoted field contains a line break. Only
datasets with such fields are read one file per task: streamed if they use a single line separator, and otherwise
loaded into task memory. In all cases, records may end in any mix of LF, CRLF and CR, and empty lines are skipped.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.functions.columns import column
from spokehouse.operators.frames import with_columns_once
from spokehouse.operators.joins import lookup_join
from spokehouse.sources import files
from spokehouse.sources.scratch import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# A quote is special only at the start of a field, so the one in 26" is a literal character.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)

# Spark's line-based reader would skip a whitespace-only line, even though it is a record.
WHITESPACE_ONLY_PATTERN = r"\A[\x00-\x20]++\z"

# The byte-order mark, decoded as either UTF-8 or Latin-1.
BOM_PATTERN = r"\A(?:\ufeff|\xef\xbb\xbf)"

FILE = "_csv_file"
ENCODING = "_csv_encoding"
RAW_RECORD = "_csv_record"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files at a path that share a header. ``encodings`` maps each file to its encoding, if they differ."""

    spark: SparkSession
    path: str
    header: list[str]
    multiline: bool
    encoding: str = UTF_8
    encodings: DataFrame | None = None
    line_end: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        multiline: bool | None = None,
        line_end: str | None = None,
    ) -> CsvFiles:
        """Open UTF-8 files. ``multiline`` and, for multiline files, ``line_end`` are detected unless given."""
        files.require_input(spark, path)
        if multiline is None:
            multiline = (
                not _read_lines(spark, path).filter(_needs_multiline_reader()).isEmpty()
            )
        return cls(
            spark, path, _read_first_header(spark, path), multiline, line_end=line_end
        )

    @classmethod
    def open_any_encoding(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Open each file as UTF-8 if it is entirely valid UTF-8, and otherwise as Latin-1.

        Spark silently replaces undecodable bytes, so a first pass validates every line of every file.
        """
        source = cls.open(spark, path, multiline=False)
        header_hash = F.when(
            _is_header_candidate(), F.xxhash64(F.replace(_decode_line(), F.lit('"')))
        )
        file_profiles_df = materialize(
            _read_lines(spark, path)
            .groupBy(F.col("_metadata.file_path").alias(FILE))
            .agg(
                F.when(F.bool_and(F.is_valid_utf8("value")), UTF_8)
                .otherwise(LATIN_1)
                .alias(ENCODING),
                F.bool_or(_needs_multiline_reader()).alias("multiline"),
                F.first(header_hash, ignorenulls=True).alias("header"),
            )
        )
        multiline, headers_differ, encoding, other_encoding = file_profiles_df.select(
            F.bool_or("multiline"),
            F.min("header") != F.max("header"),
            F.min(ENCODING),
            F.max(ENCODING),
        ).first()
        if headers_differ:
            raise ValueError(f"a header does not conform to the others in {path}")
        if encoding == other_encoding:
            return replace(source, multiline=multiline, encoding=encoding)
        # Latin-1 preserves every byte, so values from UTF-8 files can be decoded afterwards.
        return replace(
            source,
            multiline=multiline,
            encoding=LATIN_1,
            encodings=file_profiles_df.select(FILE, ENCODING),
        )

    @property
    def names(self) -> list[str]:
        """The column names. Empty or duplicate names are suffixed with their position."""
        lower_names = [name.lower() for name in self.header]
        return [
            (
                name
                if name and lower_names.index(lower_names[i]) == i
                else f"{name}_{i + 1}"
            )
            for i, name in enumerate(self.header)
        ]

    def table(
        self, schema: StructType | None = None, encoding_column: str | None = None
    ) -> DataFrame:
        """Read the rows, as strings unless a schema is given. A record with the wrong field count fails the read."""
        if schema is not None and schema.names != self.names:
            raise ValueError(
                f"the header does not conform to the schema: {self.header} against {schema.names}"
            )
        schema = _string_schema(self.names) if schema is None else schema
        if not self.multiline:
            df = self.parsed_by_spark(schema)
        elif line_end := self.line_end or self._only_line_end():
            df = replace(self, line_end=line_end).parsed_by_spark(schema)
        else:
            df = _fields_to_columns(self._fields_of_whole_files(), schema)
        value_cols = [self._decoded(column(name)).alias(name) for name in schema.names]
        encoding_cols = (
            [F.col(ENCODING).alias(encoding_column)] if encoding_column else []
        )
        return self._with_encoding(df).select(*value_cols, *encoding_cols)

    def records(self) -> DataFrame:
        """Return each record's ``fields`` as a variable-length string array. Empty fields are null.

        For multiline input, each file must fit in task memory.
        """
        if self.multiline:
            df = self._fields_of_whole_files()
        else:
            parsed_df = self.parsed_by_spark(
                _string_schema([*self.names, RAW_RECORD]), mode="PERMISSIVE"
            )
            fields = F.coalesce(
                _fields(F.col(RAW_RECORD)), F.array(*map(column, self.names))
            )
            df = with_columns_once(parsed_df, {RAW_RECORD: fields}).select(
                FILE, F.col(RAW_RECORD).alias("fields")
            )
        return self._with_encoding(df).select(
            F.transform("fields", lambda field: self._decoded(field)).alias("fields")
        )

    def parsed_by_spark(self, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
        """Read the files with Spark's built-in CSV reader, adding each row's source file path."""
        reader = self.spark.read.options(
            escape='"', mode=mode, columnNameOfCorruptRecord=RAW_RECORD
        )
        df = reader.csv(
            _escape_glob(self.path),
            schema=schema,
            header=True,
            encoding=self.encoding,
            multiLine=self.multiline,
            # Without an explicit separator, the multiline parser would also normalize line endings in quoted fields.
            lineSep=self.line_end if self.multiline else None,
            # Spark can validate each file's header only if the names it reads match the schema exactly.
            enforceSchema=self.names != self.header or self.encodings is not None,
        )
        return df.withColumn(FILE, F.col("_metadata.file_path"))

    def _only_line_end(self) -> str | None:
        """Return LF or CRLF if it is the only line separator used. Spark's multiline parser supports just one."""
        lines_df = _read_lines(self.spark, self.path, "\n")
        if lines_df.filter(F.col("value").contains("\r")).isEmpty():
            return "\n"
        return (
            "\r\n"
            if lines_df.filter(~F.col("value").rlike(r"\A[^\r]*+\r\z")).isEmpty()
            else None
        )

    def _fields_of_whole_files(self) -> DataFrame:
        content = (
            F.col("value")
            if self.encoding == UTF_8
            else F.decode(F.col("value").cast("binary"), self.encoding)
        )
        records = F.regexp_extract_all(
            F.regexp_replace(content, BOM_PATTERN, ""), F.lit(RECORD_PATTERN), 0
        )
        whole_files_df = self.spark.read.text(_escape_glob(self.path), wholetext=True)
        indexed_df = whole_files_df.select(
            F.col("_metadata.file_path").alias(FILE),
            F.posexplode(records).alias("place", "record"),
        )

        header = F.array(*(F.lit(name or None).cast("string") for name in self.header))
        is_data_row = (
            F.when(F.col("place") > 0, True)
            .when(
                F.lit(self.encodings is not None)
                | (_fields(F.col("record")) == header),
                False,
            )
            .otherwise(
                F.raise_error(
                    F.concat(F.lit("a header does not conform to the others: "), FILE)
                )
            )
        )
        return with_columns_once(
            indexed_df.filter(is_data_row), {"fields": _fields(F.col("record"))}
        ).select(FILE, "fields")

    def _with_encoding(self, df: DataFrame) -> DataFrame:
        if self.encodings is None:
            return df.withColumn(ENCODING, F.lit(self.encoding))
        return lookup_join(df, self.encodings, [FILE])

    def _decoded(self, value: Column) -> Column:
        if self.encodings is None:
            return value
        return F.when(
            F.col(ENCODING) == UTF_8, F.encode(value, LATIN_1).cast("string")
        ).otherwise(value)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back files just exported with this schema, without splitting any file across tasks."""
    return (
        CsvFiles(spark, path, schema.names, multiline=True, line_end="\n")
        .parsed_by_spark(schema)
        .drop(FILE)
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), text)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})")
        ),
        unquote,
    )


def _fields_to_columns(records_df: DataFrame, schema: StructType) -> DataFrame:
    message = F.concat(F.lit("a record has too few or too many fields in "), FILE)
    validated_df = records_df.filter(
        F.when(F.size("fields") == len(schema), True).otherwise(F.raise_error(message))
    )
    return validated_df.select(
        FILE,
        *(
            F.get("fields", i).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ),
    )


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    header_row = (
        _read_lines(spark, path)
        .filter(_is_header_candidate())
        .select(_decode_line())
        .first()
    )
    if header_row is None:
        raise ValueError(f"{path} holds no CSV file with a header")
    return next(csv.reader([header_row[0]]))


def _is_header_candidate() -> Column:
    return (F.col("_metadata.file_block_start") == 0) & (F.col("value") != "")


def _decode_line() -> Column:
    return F.coalesce(
        F.try_validate_utf8("value"), F.decode(F.col("value").cast("binary"), LATIN_1)
    )


def _needs_multiline_reader() -> Column:
    line = F.col("value")
    return (line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN)) | (
        (line < "!") & line.rlike(WHITESPACE_ONLY_PATTERN)
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    return spark.read.text(_escape_glob(path), lineSep=line_end)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
