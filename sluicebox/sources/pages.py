"""Read landed API responses and extract their records.

A page is *valid* if its status is 200 and its body is valid JSON with records at a path defined by
its endpoint's envelope. Its *records* are the objects at that path; ``pos`` is their 1-based
position in the list, counting non-object elements.

Declared fields are extracted with Spark expressions (:func:`parse_pages`). Records with an unknown
schema are flattened by a Python function (:func:`map_records`).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions import arrays, names
from sluicebox.functions.base import case_when, fill_null
from sluicebox.functions.batches import map_rows
from sluicebox.functions.cells import CELLS_TYPE
from sluicebox.functions.flatten import Flattener, FlattenStyle
from sluicebox.functions.json_text import make_json_parser
from sluicebox.functions.text import empty_to_null, matches
from sluicebox.operators import documents, relational
from sluicebox.operators.columns import with_pushdown_barrier, columns_except
from sluicebox.operators.documents import MapOf, Shape
from sluicebox.operators.nested import explode_with_position
from sluicebox.sources.files import read_whole_files
from sluicebox.sources.tables import read_table, repartition_if_small

HTTP_OK = 200
LOADED = "loaded"
# Path for records at the root of the response body.
ROOT_RECORD_PATH = ""
SNAKE_CASE_STYLE = FlattenStyle(key=names.snake_key, single_line=True)
PASCAL_CASE_STYLE = replace(SNAKE_CASE_STYLE, key=names.pascal_name)
NO_RECORD_PATHS: Mapping[str, str] = MappingProxyType({})

_PAGE_FILE_PATTERN = r"(?:(.+)_)?page_([0-9]+)\.json\z"


@dataclass(frozen=True)
class Envelope:
    """The location of records in an endpoint's response, and how their keys map to column names.

    Attributes:
        places: Candidate dotted paths into the body. The first that matches ``form`` is used.
        form: 'list' for a list of records, 'keyed' for an object with records under all-digit
            keys, and 'single' for an object that is the only record.
        style: Default flattening style, which a job may override.
    """

    places: tuple[str, ...] = (ROOT_RECORD_PATH,)
    form: str = "list"
    style: FlattenStyle = SNAKE_CASE_STYLE

    def extract(self, document_col: str, shape: Shape) -> Column:
        """Extract a page's elements as ``shape``. Non-objects and invalid pages yield null."""
        return F.coalesce(
            *(self._extract_at(document_col, shape, path) for path in self._paths())
        )

    def elements(self, body: object) -> list | None:
        """Extract the elements of a body parsed in Python; see :meth:`extract`.

        A keyed record gets its key as its ``id``.
        """
        for path in self._paths():
            node = body
            for key in path:
                node = node.get(key) if isinstance(node, dict) else None
            if self.form == "list" and isinstance(node, list):
                return node
            if self.form == "single" and isinstance(node, dict):
                return [node]
            if self.form == "keyed" and isinstance(node, dict):
                return [
                    (
                        _with_last_member(value, "id", key)
                        if isinstance(value, dict)
                        else None
                    )
                    for key, value in sorted(node.items())
                    if key.isascii() and key.isdigit()
                ]
        return None

    def _paths(self) -> list[list[str]]:
        return [path.split(".") if path else [] for path in self.places]

    def _extract_at(
        self, document_col: str, shape: Shape, path: Sequence[str]
    ) -> Column:
        if self.form == "list":
            return documents.extract(document_col, [shape], path)
        if self.form == "keyed":
            entries = documents.extract(document_col, MapOf(shape), path)
            return F.map_values(
                F.map_filter(entries, lambda key, _: is_record_key(key))
            )
        record = documents.extract(document_col, shape, path)
        return F.when(record.isNotNull(), F.array(record))


ENVELOPES = {
    "payments": Envelope(("data",)),
    "subscriptions": Envelope(("data",)),
    "subscription_payments": Envelope(("data",)),
    "transactions": Envelope(("data",)),
    "pedidos": Envelope(("PEDIDOS",)),
    "leads": Envelope(("leads",)),
    "teams": Envelope(("teams",)),
    "spaces": Envelope(("spaces",)),
    "folders": Envelope(("folders",)),
    "lists": Envelope(("lists",)),
    "tasks": Envelope(("tasks",)),
    "cards": Envelope(("cards",)),
    "sale_users": Envelope(("items",)),
    "atendimentos": Envelope(("lista",)),
    "clientes": Envelope(("data.itens",), style=PASCAL_CASE_STYLE),
    "proprietarios": Envelope(),
    "oportunidades": Envelope(),
    "imoveis": Envelope(form="keyed"),
    "resumo": Envelope(form="single"),
}


def read_pages(spark: SparkSession, data_dir: str, *endpoints: str) -> DataFrame:
    """Read the landed pages for ``endpoints`` (default: all), repartitioning small inputs."""
    pages_df = read_table(spark, data_dir, "api_pages")
    if endpoints:
        pages_df = pages_df.filter(F.col("endpoint").isin(*endpoints))
    return repartition_if_small(pages_df, "page_id")


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the response files under ``path``, one directory per endpoint, as pages.

    The page number and optional parent ID are parsed from the file name, as in
    'sub_7_page_2.json'. Assumes that only successful responses were saved.
    """
    parent_id, page_no = (
        empty_to_null(F.regexp_extract("file_name", _PAGE_FILE_PATTERN, group))
        for group in (1, 2)
    )
    return read_whole_files(spark, path).select(
        F.col("file_id").alias("page_id"),
        F.col("folder").alias("endpoint"),
        "file_name",
        parent_id.alias("parent_id"),
        fill_null(page_no.try_cast("int"), 1).alias("page_no"),
        F.col("modified_at").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").alias("body"),
    )


def read_page_records(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    shape: dict | None = None,
    style: FlattenStyle | None = None,
) -> DataFrame:
    """Read an endpoint's landed pages under ``data_dir`` and extract their :func:`records`."""
    return records(read_pages(spark, data_dir, endpoint), [endpoint], shape, style)


def read_flattened_pages(
    spark: SparkSession, data_dir: str, endpoint: str, record_paths: Mapping[str, str]
) -> DataFrame:
    """Read an endpoint's landed pages under ``data_dir`` and apply :func:`flatten_pages`."""
    envelopes = resolve_envelopes(endpoint, record_paths=record_paths)
    return flatten_pages(read_pages(spark, data_dir, endpoint), envelopes)


def records(
    pages_df: DataFrame,
    endpoints: Sequence[str],
    shape: dict | None = None,
    style: FlattenStyle | None = None,
) -> DataFrame:
    """Return one row per record in the endpoints' valid pages, with the page columns and ``pos``.

    Fields declared in ``shape`` are returned in the ``record`` struct. If ``style`` is given or
    ``shape`` is omitted, all fields are flattened into ``cells``.
    """
    envelopes = resolve_envelopes(*endpoints)
    if style:
        envelopes = {
            name: replace(envelope, style=style) for name, envelope in envelopes.items()
        }
    if shape is None:
        return explode_flat_records(flatten_pages(pages_df, envelopes))
    if style:
        return zip_records_with_cells(
            flatten_pages(pages_df, envelopes), shape, envelopes
        )
    records_df = explode_with_position(
        parse_pages(pages_df, shape, envelopes), "elements", "record"
    )
    return _decode_records(records_df, shape)


def zip_records_with_cells(
    mapped_pages_df: DataFrame,
    shape: dict,
    envelopes: Mapping[str, Envelope] = ENVELOPES,
) -> DataFrame:
    """Extract :func:`records`, pairing each with its element of the ``flat`` array as ``cells``."""
    parsed_df = parse_pages(mapped_pages_df, shape, envelopes)
    zipped_df = explode_with_position(
        parsed_df, F.arrays_zip("elements", "flat"), "record"
    )
    columns = {"cells": F.col("record.flat"), "record": F.col("record.elements")}
    return _decode_records(
        zipped_df.withColumns(columns).filter(F.col("record").isNotNull()), shape
    )


def resolve_envelopes(
    *endpoints: str, record_paths: Mapping[str, str] = NO_RECORD_PATHS
) -> dict[str, Envelope]:
    """Return the envelope for each of the given endpoints.

    ``record_paths`` adds or overrides the dotted path to an endpoint's record list.
    """
    envelopes = ENVELOPES | {
        endpoint: replace(ENVELOPES.get(endpoint, Envelope()), places=(path,))
        for endpoint, path in record_paths.items()
    }
    if unknown := [endpoint for endpoint in endpoints if endpoint not in envelopes]:
        raise ValueError(
            f"no envelope is known for {', '.join(unknown)}; give its record path"
        )
    return {endpoint: envelopes[endpoint] for endpoint in endpoints}


def successful_response_body() -> Column:
    """Return a page's body, or null if the request failed."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def is_record_key(key: Column) -> Column:
    """Check whether a key in a keyed envelope identifies a record, not pagination metadata."""
    return matches(key, "[0-9]+")


def count_records(elements_col: str) -> Column:
    """Count the records (non-null elements) in a page. Return 0 for an invalid page."""
    return arrays.length(F.array_compact(elements_col))


def parse_pages(
    pages_df: DataFrame, shape: Shape, envelopes: Mapping[str, Envelope] = ENVELOPES
) -> DataFrame:
    """Add ``elements``: each page's list extracted as ``shape``, or null for an invalid page."""
    endpoints_by_envelope = defaultdict(list)
    for endpoint, envelope in envelopes.items():
        endpoints_by_envelope[envelope].append(endpoint)
    elements = case_when(
        (F.col("endpoint").isin(endpoints), envelope.extract("_document", shape))
        for envelope, endpoints in endpoints_by_envelope.items()
    )
    parsed_df = documents.with_document(
        pages_df, "_document", successful_response_body(), shape
    )
    return with_pushdown_barrier(parsed_df, "elements", elements).drop("_document")


def map_records(
    mapper_factory: Callable[[Envelope], Callable[[object], object]],
    result_type: pa.DataType,
    envelopes: Mapping[str, Envelope] = ENVELOPES,
) -> Column:
    """Apply a Python mapper to each element of a page's list. Return null for an invalid page."""
    envelopes = dict(envelopes)

    def make_page_mapper() -> Callable:
        parse = make_json_parser()
        mappers = {
            endpoint: mapper_factory(envelope)
            for endpoint, envelope in envelopes.items()
        }

        def map_page(endpoint: str, body: str | None) -> list | None:
            elements = (
                envelopes[endpoint].elements(parse(body))
                if endpoint in envelopes
                else None
            )
            return None if elements is None else list(map(mappers[endpoint], elements))

        return map_page

    return map_rows(
        make_page_mapper, pa.list_(result_type), "endpoint", successful_response_body()
    )


def flatten_pages(
    pages_df: DataFrame, envelopes: Mapping[str, Envelope] = ENVELOPES
) -> DataFrame:
    """Add ``flat``: the cells of each element in the page's list, or null for an invalid page."""
    flat = map_records(
        lambda envelope: Flattener(envelope.style), CELLS_TYPE, envelopes
    )
    return pages_df.withColumn("flat", flat)


def split_records(pages_df: DataFrame, endpoint: str, key: str = "id") -> DataFrame:
    """Normalize pages into one row per record and one per object in its nested lists.

    See :mod:`sluicebox.operators.relational`.
    """
    trees = map_records(
        lambda envelope: relational.make_record_splitter(envelope.style, endpoint, key),
        relational.RELATIONAL_ROWS_TYPE,
        resolve_envelopes(endpoint),
    )
    trees_df = explode_with_position(
        pages_df.withColumn("trees", trees), "trees", "tree"
    )
    return relational.table_rows(trees_df, keep=columns_except(pages_df, "body"))


def explode_flat_records(flattened_df: DataFrame) -> DataFrame:
    """Explode :func:`flatten_pages` output into records with page columns, ``pos`` and ``cells``."""
    return explode_with_position(flattened_df, "flat", "cells").drop("flat", "body")


def with_outcome(flattened_df: DataFrame) -> DataFrame:
    """Add ``outcome``: LOADED, 'http_error', 'bad_json' or 'bad_shape'.

    Only invalid pages retain their ``body``, for debugging.
    """
    is_valid = F.col("flat").isNotNull()
    outcome = (
        F.when(is_valid, LOADED)
        .when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("_document").isNull(), "bad_json")
        .otherwise("bad_shape")
    )
    pruned_df = flattened_df.withColumn("body", F.when(~is_valid, F.col("body")))
    parsed_df = documents.with_document(
        pruned_df, "_document", successful_response_body()
    )
    return parsed_df.withColumn("outcome", outcome).drop("_document")


def _decode_records(df: DataFrame, shape: dict) -> DataFrame:
    decoded_df = df.withColumn(
        "record", documents.decode_members(F.col("record"), shape)
    )
    return decoded_df.drop("body", "elements", "flat")


def _with_last_member(record: dict, key: str, value: object) -> dict:
    """Return a copy with ``key`` set last, so it takes precedence if column names collide."""
    return {k: v for k, v in record.items() if k != key} | {key: value}
