"""Validate a raw store before the preparation job writes any output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, count, desc, lit, when

from threadlake import schemas
from threadlake.functions.json import is_json
from threadlake.functions.text import preview
from threadlake.operators.keyed import union_with_label
from threadlake.operators.parsing import compute_once, repartition_if_needed

REQUIRED_COLUMNS = {"posts": schemas.RAW_POSTS, "comments": schemas.RAW_COMMENTS}
ROW_KEYS = {"posts": "post_id", "comments": "comment_id"}

_ERROR_MESSAGES = {
    "missing_table": "table {table_name} is missing",
    "missing_columns": "table {table_name} lacks the column(s) {missing}",
    "empty": "table {table_name} has no rows; ingest {table_name} first",
}


class InvalidStoreError(ValueError):
    """Raised when the raw store fails validation."""


def check_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per required table with its first ``problem`` (or ``ok``) and ``row_count``."""
    reports = {}
    for name, required_columns in REQUIRED_COLUMNS.items():
        df = tables.get(name)
        row_count = count("*")
        missing = None
        if df is None:
            df = spark.range(1)
            row_count = lit(None)
            problem = lit("missing_table")
        elif missing_columns := sorted(set(required_columns) - set(df.columns)):
            problem = lit("missing_columns")
            missing = ",".join(missing_columns)
        else:
            problem = when(row_count == 0, "empty").otherwise("ok")
        reports[name] = df.select(
            problem.alias("problem"),
            lit(missing).cast("string").alias("missing"),
            row_count.cast("bigint").alias("row_count"),
        )
    return union_with_label("table_name", reports)


def check_stores(
    spark: SparkSession, stores: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Run ``check_tables`` on each named store, marking it ``accepted`` if all its tables pass."""
    reports = {name: check_tables(spark, tables) for name, tables in stores.items()}
    is_accepted = bool_and(col("problem") == "ok").over(Window.partitionBy("store"))
    return union_with_label("store", reports).withColumn("accepted", is_accepted)


def find_invalid_json(df: DataFrame, key: str, column: str) -> DataFrame:
    """Find rows where ``column`` is null (``not_text``) or not one JSON value (``malformed``)."""
    text = col(column)
    invalid_df = compute_once(
        repartition_if_needed(df), "_valid", is_json(text)
    ).filter(~col("_valid"))
    return invalid_df.select(
        col(key).cast("string").alias("row_id"),
        when(text.isNull(), "not_text").otherwise("malformed").alias("problem"),
        preview(text).alias("preview"),
    )


def validate(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``InvalidStoreError`` unless both raw tables pass the structure and JSON checks."""
    validate_structure(spark, tables)
    validate_payloads({name: tables[name] for name in ROW_KEYS})


def validate_structure(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``InvalidStoreError`` unless both raw tables have rows and the required columns."""
    errors = check_tables(spark, tables).filter(col("problem") != "ok").collect()
    if errors:
        details = "; ".join(
            _ERROR_MESSAGES[row.problem].format(**row.asDict()) for row in errors
        )
        raise InvalidStoreError(f"Not a complete raw store: {details}")
    for name in ROW_KEYS:
        if dict(tables[name].dtypes)["raw_data"] != "string":
            raise InvalidStoreError(f"{name}.raw_data is not a text column")


def validate_payloads(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``InvalidStoreError`` if any payload is invalid JSON, reporting the first such row."""
    reports = {
        name: find_invalid_json(tables[name], ROW_KEYS[name], "raw_data")
        for name in tables
    }
    error = (
        union_with_label("table_name", reports)
        .orderBy(desc("table_name"), "row_id")
        .first()
    )
    if error:
        detail = (
            "null"
            if error.problem == "not_text"
            else f"not valid JSON: {error.preview!r}"
        )
        raise InvalidStoreError(
            f"{error.table_name}.raw_data of {error.row_id!r} is {detail}"
        )
