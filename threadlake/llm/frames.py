"""Shared DataFrame helpers for adding computed columns, wrapping rows and sizing groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlake.llm.arrays import batch_slices
from threadlake.runtime.session import get_shuffle_partitions

SLICE_SIZE = 1 << 20


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(wrapped_df: DataFrame, **new_columns: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    exprs = {
        name: col(column) if isinstance(column, str) else column
        for name, column in new_columns.items()
    }
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in names),
        *(expr.alias(name) for name, expr in exprs.items()),
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that ``compute`` derives from a non-null string or array column.

    ``compute`` receives whole values in slices of about ``slice_size`` bytes or elements, so its
    memory use is independent of the session's Arrow batch size. It returns the ``schema_ddl``
    fields by name. Only the source column is sent to Python, and downstream filters on the result
    do not re-evaluate the UDF.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for batch_slice in batch_slices(length_fn(batch).to_numpy(), slice_size):
                result = compute(batch[batch_slice])
                columns = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    wrapped_df = df.select(row_struct(), inline(array(compute_udf(source))))
    return unwrap_row(wrapped_df, **{name: name for name in schema.names})


def choose_group_count(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return the group count needed for ``max_group_size``, at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(df.sparkSession), -(-total_size // max_group_size)
    )
