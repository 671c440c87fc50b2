"""Infer a schema for JSON objects and extract their keys as typed columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, collect_set, get, inline, when

from threadlake.functions.json import parse


def infer_column_types(df: DataFrame, members_col: str) -> dict[str, str]:
    """Map each key in ``members_col`` to a Spark type that can hold all its values.

    Integers are ``bigint``, widened to ``double`` if any value is floating-point. Arrays are
    ``array<string>``. Objects and mixed-type keys are kept as JSON text. All rows are scanned, but
    only one entry per output column is collected to the driver.
    """
    json_type, value = col("type"), col("value")
    column_type = (
        when(json_type == "boolean", "boolean")
        .when(json_type == "array", "array<string>")
        .when(json_type != "number", "string")
        .when(value.rlike("[.eE]"), "double")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "string")
    )
    key_types = (
        df.select(inline(members_col))
        .groupBy("key")
        .agg(collect_set(column_type))
        .collect()
    )
    return {key: _common_type(set(types)) for key, types in sorted(key_types)}


def extract_typed_column(members_col: str, key: str, dtype: str) -> Column:
    """Extract a key's value as its type from ``infer_column_types``; null if the key is absent."""
    members = col(members_col)
    value = get(members["value"], (array_position(members["key"], key) - 1).cast("int"))
    return parse(value, dtype) if dtype.startswith("array") else value.cast(dtype)


def alias_columns(
    columns: Mapping[str, Column],
    reserved: Iterable[str],
    then: Mapping[str, Column] | None = None,
) -> list[Column]:
    """Alias each column with its key, listing ``columns`` first and ``then`` last.

    Spark column names are case-insensitive, so a key that collides with an earlier one, or with a
    name in ``reserved``, gets the suffix ``_2``, ``_3`` and so on.
    """
    used_names = {name.lower() for name in reserved}
    aliased = []
    for key, column in [*columns.items(), *(then or {}).items()]:
        name, suffix = key, 1
        while not name or name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        aliased.append(column.alias(name))
    return aliased


def align_column_types(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast columns shared across tables to a common type so that the tables can be unioned."""
    types_by_column = defaultdict(set)
    for df in tables.values():
        for name, dtype in df.dtypes:
            types_by_column[name.lower()].add(dtype)

    def cast_columns(df: DataFrame) -> DataFrame:
        # Keys may contain dots and backticks, so select the columns by position.
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        dtypes = (_common_type(types_by_column[name.lower()]) for name in df.columns)
        return positional_df.select(
            *(positional_df[i].cast(dtype) for i, dtype in enumerate(dtypes))
        )

    return {name: cast_columns(df).toDF(*df.columns) for name, df in tables.items()}


def _common_type(types: set[str]) -> str:
    if types == {"bigint", "double"}:
        return "double"
    return min(types) if len(types) == 1 else "string"
