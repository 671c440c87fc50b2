"""Read and write the list of post IDs to collect: headerless CSV with the ID in the first field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
)

from threadlake.functions.text import strip

# A field is an optional quoted section, where "" escapes a quote, followed by unquoted text.
_FIRST_FIELD = r'\A(?:"((?:[^"]++|"")*+)"?)?([^,]*)'
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+'


def read_id_list(
    spark: SparkSession, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read the first field of each record as ``post_id``, dropping blanks but keeping duplicates.

    By default each line is a record, so large files are split across tasks. With
    ``quoted_line_breaks``, quoted fields may span lines and each file is read by a single task.
    """
    records_df = spark.read.text(path, wholetext=quoted_line_breaks)
    record_col = col("value")
    if quoted_line_breaks:
        matches = regexp_extract_all(
            record_col, lit(f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+"), 0
        )
        records_df = records_df.select(explode(matches).alias("value"))
    quoted, unquoted = (
        regexp_extract(record_col, _FIRST_FIELD, group) for group in (1, 2)
    )
    first_field = concat(replace(quoted, lit('""'), lit('"')), unquoted)
    return clean_ids(records_df.select(first_field.alias("post_id")))


def write_id_list(ids_df: DataFrame, path: str) -> None:
    """Write the ``post_id`` column as CSV that ``read_id_list`` can read back."""
    ids_df.select("post_id").write.csv(
        path, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def clean_ids(df: DataFrame) -> DataFrame:
    """Trim whitespace from ``post_id`` and drop rows where it is empty or null."""
    return df.withColumn("post_id", strip(col("post_id"))).filter(col("post_id") != "")
