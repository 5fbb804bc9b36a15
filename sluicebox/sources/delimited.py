"""Parse landed delimited files, one file per row, using Spark expressions.

Spark's CSV reader applies one header to all files and does not expose the record numbers and field
counts needed for validation and permissive loads. Here, records end at LF or CRLF, and empty lines
are skipped. A field that starts with a double quote is quoted up to the next unescaped (undoubled)
quote or the end of the file; quotes elsewhere are literal characters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays
from sluicebox.functions.base import case_when
from sluicebox.functions.text import is_filled
from sluicebox.operators.columns import with_pushdown_barrier
from sluicebox.sources.tables import read_table, repartition_if_small

# Matches the contents of a quoted field. It never backtracks, so any field length is safe.
_QUOTED_BODY_PATTERN = '(?>[^"]*)(?:""[^"]*)*+'


@dataclass(frozen=True)
class FileLayout:
    """Parsing options for the delimited files in one folder."""

    delimiter: str = ";"
    quoted: bool = True
    skip_blank_lines: bool = False

    def parse(self, content: Column) -> Column:
        """Parse a file into an array of records, each an array of fields, with the header first."""
        is_record: Callable = (
            is_filled if self.skip_blank_lines else lambda line: line != ""
        )
        return F.transform(F.filter(self._lines(content), is_record), self._fields)

    @property
    def _mark(self) -> str:
        """The delimiter, escaped for use in a regular expression."""
        return rf"\x{{{ord(self.delimiter):x}}}"

    def _lines(self, content: Column) -> Column:
        """Split a file into raw records, using a simple split unless it contains quotes."""
        simple_split = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
        if not self.quoted:
            return simple_split
        field = rf'(?:"{_QUOTED_BODY_PATTERN}"?)?+(?:[^{self._mark}\r\n]+|\r(?!\n))*+'
        record = rf"\G({field}(?:{self._mark}{field})*+)(?:\r?\n|\z)"
        quote_aware_split = F.regexp_extract_all(content, F.lit(record))
        return F.when(content.contains('"'), quote_aware_split).otherwise(simple_split)

    def _fields(self, line: Column) -> Column:
        """Split a record into fields and unquote them."""
        # Java's split has a fast path that bypasses the regex engine for escaped punctuation.
        simple_split = F.split(
            line, self._mark if self.delimiter.isalnum() else "\\" + self.delimiter
        )
        if not self.quoted:
            return simple_split
        field = rf'\G{self._mark}((?:"{_QUOTED_BODY_PATTERN}"?)?+[^{self._mark}]*)'
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), line), F.lit(field)
        )
        return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
            simple_split
        )


DEFAULT_LAYOUT = FileLayout()
FOLDER_LAYOUTS = {
    "chamados": FileLayout(","),
    "produtos": FileLayout("|"),
    "dump": FileLayout("\t", quoted=False),
}


def parse_files(
    files_df: DataFrame, layouts: Mapping[str, FileLayout] = FOLDER_LAYOUTS
) -> DataFrame:
    """Replace each file's ``content`` with ``records``, parsed using its folder's layout."""
    content = F.col("content")
    records = DEFAULT_LAYOUT.parse(content)
    if layouts:
        cases = [
            (F.col("folder") == name, layout.parse(content))
            for name, layout in layouts.items()
        ]
        records = case_when(cases, records)
    return with_pushdown_barrier(files_df, "records", records).drop("content")


def parse_folder(
    files_df: DataFrame, folder: str, layout: FileLayout | None = None
) -> DataFrame:
    """Parse only the files in ``folder``; see :func:`parse_files`."""
    layout = layout or FOLDER_LAYOUTS.get(folder, DEFAULT_LAYOUT)
    folder_df = repartition_if_small(
        files_df.filter(F.col("folder") == folder), "file_id"
    )
    return with_pushdown_barrier(
        folder_df, "records", layout.parse(F.col("content"))
    ).drop("content")


def read_folder(
    spark: SparkSession, data_dir: str, folder: str, layout: FileLayout | None = None
) -> DataFrame:
    """Read the landed files under ``data_dir`` and apply :func:`parse_folder`."""
    return parse_folder(read_table(spark, data_dir, "landed_files"), folder, layout)


def header() -> Column:
    """Return a parsed file's header, or null if the file has no records."""
    return arrays.first("records")


def explode_data_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data record, with ``fields`` and ``line_no`` (the header is line 1)."""
    lines_df = parsed_df.select(
        "*", F.posexplode("records").alias("line_no", "fields")
    ).drop("records")
    numbered_df = lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)
    return numbered_df.filter(F.col("line_no") > 1)


def explode_header_names(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and distinct header ``column_name``, with its ``position``."""
    names = F.posexplode(F.array_distinct(header())).alias("position", "column_name")
    return parsed_df.select("file_id", "folder", names)


def map_fields_to_header(parsed_df: DataFrame) -> DataFrame:
    """Return one row per data record, with ``values`` mapping its file's header names to fields.

    Duplicate names use the first occurrence, missing fields are null and extra fields are ignored.
    """
    lines_df = explode_data_records(_with_header(parsed_df))
    fields = F.transform("_positions", lambda position: F.get("fields", position))
    values = F.map_from_arrays("_names", fields)
    return lines_df.withColumn("values", values).drop("_names", "_positions", "fields")


def group_values_by_column(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and ``column_name``, with that column's ``values``.

    This is the column-oriented equivalent of :func:`map_fields_to_header`.
    """
    data_records = F.slice("records", 2, F.array_size("records"))

    def build_column_struct(name: Column, position: Column) -> Column:
        values = F.transform(data_records, lambda fields: F.get(fields, position))
        return F.struct(name.alias("column_name"), values.alias("values"))

    columns = F.inline(F.zip_with("_names", "_positions", build_column_struct))
    return _with_header(parsed_df).select("file_id", "folder", columns)


def _with_header(parsed_df: DataFrame) -> DataFrame:
    """Add the header's distinct ``_names`` and the ``_positions`` of their first occurrences."""
    names = F.array_distinct(header())
    positions = F.transform(
        names, lambda name: (F.array_position(header(), name) - 1).cast("int")
    )
    return parsed_df.withColumns({"_names": names, "_positions": positions})


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_BODY_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
