"""Read delimited and JSON files from a directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.functions.base import string_schema
from sluicebox.operators.columns import with_pushdown_barrier

_MALFORMED_COLUMN = "_malformed_record"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with a header line that round-trips text unchanged.

    ``quoting`` is 'minimal', 'all', or 'none' for values that are already sanitized.
    ``single_line`` assumes that no value contains a line break, which lets Spark split large files.
    Empty strings are read as null unless ``keeps_empty_text`` is set, which distinguishes a quoted
    empty field from a missing value.
    """

    delimiter: str = ";"
    quoting: str = "minimal"
    single_line: bool = False
    keeps_empty_text: bool = False

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's CSV reader."""
        # With the default charToEscapeQuoteEscaping, the reader drops a NUL that follows a quote.
        reader_options = {
            "multiLine": str(not self.single_line),
            "charToEscapeQuoteEscaping": '"',
        }
        if self.keeps_empty_text:
            reader_options["nullValue"] = uuid.uuid4().hex
        return self._options() | reader_options

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's CSV writer."""
        # The writer quotes a line starting with the comment character, so use one that never occurs.
        unquoted_options = {"emptyValue": "", "comment": '"'}
        quoting_options = {
            "minimal": {},
            "all": {"quoteAll": "true"},
            "none": unquoted_options,
        }
        return self._options() | quoting_options[self.quoting]

    def _options(self) -> dict[str, str]:
        return {
            "header": "true",
            "sep": self.delimiter,
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


SEMICOLON = CsvFormat()
QUOTE_ALL = CsvFormat(quoting="all")
UNQUOTED = CsvFormat(quoting="none", single_line=True)


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = SEMICOLON,
    schema: StructType | str | None = None,
    detect_types: bool = False,
) -> DataFrame:
    """Read CSV files with LF line endings and a common header; ``path`` may be a glob.

    Columns are strings unless ``schema`` is given or ``detect_types`` enables schema inference,
    which costs an extra pass. For files of unknown quality, use :func:`read_whole_files` with
    :mod:`sluicebox.sources.delimited`.
    """
    reader = spark.read.options(**csv_format.read_options())
    return reader.csv(path, schema=schema, inferSchema=detect_types)


def read_csv_strict(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    csv_format: CsvFormat = SEMICOLON,
) -> DataFrame:
    """Read ``columns`` as strings, failing on any record with a different number of fields.

    The check runs as part of the scan, so validation needs no separate pass.
    """
    df = _read_with_malformed_column(spark, path, columns, csv_format)
    message = F.format_string(
        "a record in %s does not match the header: %s", F.lit(path), df[0]
    )
    assertion = F.assert_true(F.col(_MALFORMED_COLUMN).isNull(), message)
    return with_pushdown_barrier(df, _MALFORMED_COLUMN, assertion).drop(
        _MALFORMED_COLUMN
    )


def validate_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    csv_format: CsvFormat = SEMICOLON,
) -> int:
    """Count a CSV table's records, and fail if any has more or fewer fields than ``columns``."""
    df = _read_with_malformed_column(spark, path, columns, csv_format)
    record_count, malformed_count, _ = df.agg(
        F.count("*"), F.count(_MALFORMED_COLUMN), F.count(df[0])
    ).first()
    if malformed_count:
        raise ValueError(
            f"{malformed_count} of {record_count} records in {path} do not match the header"
        )
    return record_count


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, in the layout of the ``landed_files`` table.

    ``folder`` is the parent directory's name, and ``file_id`` is a hash of the path. Spark lists
    empty files but does not scan them, so their ``modified_at`` is the read time.
    """
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    content_df = raw_df.select(
        _normalize_file_uri("_metadata.file_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    all_files_df = spark.createDataFrame(
        pa.table({"uri": pa.array(raw_df.inputFiles(), pa.string())})
    )
    # The binaryFile reader returns file paths without opening the files.
    non_empty_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    empty_files_df = all_files_df.select(_normalize_file_uri("uri")).join(
        non_empty_df.select(_normalize_file_uri("_metadata.file_path")),
        "location",
        "left_anti",
    )
    return content_df.union(
        empty_files_df.select("location", F.lit(""), F.current_timestamp())
    ).select(
        F.xxhash64("location").alias("file_id"),
        F.split_part("location", F.lit("/"), F.lit(-2)).alias("folder"),
        F.split_part("location", F.lit("/"), F.lit(-1)).alias("file_name"),
        "content",
        "modified_at",
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-terminated lines from a directory with one file per table, such as 'orders.tsv'.

    Each ``line`` has its ``table_name`` and a ``position`` sort key that preserves line order.
    Large files are split across tasks.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(path, lineSep="\n").select(
        F.substring_index("_metadata.file_name", ".", 1).alias("table_name"),
        position.alias("position"),
        F.col("value").alias("line"),
    )


def _read_with_malformed_column(
    spark: SparkSession, path: str, columns: Sequence[str], csv_format: CsvFormat
) -> DataFrame:
    """Read CSV files with an extra column that captures malformed records.

    Spark rejects queries that reference only that column, so callers must also read another.
    """
    return (
        spark.read.options(**csv_format.read_options(), columnPruning="false")
        .option("columnNameOfCorruptRecord", _MALFORMED_COLUMN)
        .csv(path, schema=string_schema([*columns, _MALFORMED_COLUMN]))
    )


def _normalize_file_uri(uri_col: str) -> Column:
    """Decode a file URI and drop an empty authority, so 'file:///a' equals 'file:/a'."""
    decoded = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^([^:/]+):///", "$1:/").alias("location")
