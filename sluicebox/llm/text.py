"""Text helpers shared by corpus operators, including running Python UDFs over small slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sluicebox.functions.base import ColumnLike, as_column, named, fill_null

# Word delimiters: a word is a run of any other characters.
SPACES = " \t\n\v\f\r"
# Processing a text takes many times its size in memory, so batches are sliced to about this size.
SLICE_BYTES = 4 * 2**20
ROW_BYTES = 256


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters only."""
    text = as_column(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: ColumnLike) -> Column:
    """Return the word count as a bigint (0 for null) without building an array of words."""
    word_markers = F.regexp_replace(
        fill_null(text, ""), f"[^{SPACES}]+[{SPACES}]*", "w"
    )
    return F.octet_length(F.regexp_replace(word_markers, f"^[{SPACES}]+", "")).cast(
        "bigint"
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Return an (id, text hash) key that distinguishes documents even with null or reused ids."""
    text_hash = F.xxhash64(fill_null(named(text_column), ""))
    return F.struct(named(id_column).alias("doc_id"), text_hash.alias("text_hash"))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about SLICE_BYTES; individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def sanitize_text(text: ColumnLike) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(fill_null(text, ""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column
) -> Column:
    """Apply ``func``, which returns one value per text, to each slice of a column's batches."""

    def apply(texts: pa.Array) -> pa.Array:
        results = (func(texts[row_slice]) for row_slice in iter_slices(texts))
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Marked nondeterministic so the optimizer does not re-evaluate the UDF in a pushed-down filter.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(text)
