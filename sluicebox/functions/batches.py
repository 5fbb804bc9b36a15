"""Arrow UDF wrappers for logic that has no built-in Spark expression."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sluicebox.functions.base import ColumnLike

# Python objects use far more memory than Arrow data, so convert each batch in small slices.
ROWS_PER_SLICE = 256


def map_rows(
    func_factory: Callable[[], Callable], return_type: pa.DataType, *inputs: ColumnLike
) -> Column:
    """Apply a Python function to each row of ``inputs``.

    ``func_factory`` creates the function on the executor, once per batch, so it can hold parsers
    and caches that cannot be pickled.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        func = func_factory()
        chunks = [pa.array([], return_type)]
        for start in range(0, len(columns[0]), ROWS_PER_SLICE):
            values = (
                column.slice(start, ROWS_PER_SLICE).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(map(func, *values)), return_type))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so predicate pushdown does not evaluate it twice.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        *inputs
    )


def map_distinct(
    func: Callable[[str], object], return_type: pa.DataType, text: ColumnLike
) -> Column:
    """Apply ``func`` once per distinct non-null string in each batch, preserving nulls."""

    def apply(column: pa.Array) -> pa.Array:
        encoded = column.dictionary_encode()
        results = pa.array(
            [func(value) for value in encoded.dictionary.to_pylist()], return_type
        )
        return results.take(encoded.indices)

    return F.arrow_udf(apply, from_arrow_type(return_type))(text)
