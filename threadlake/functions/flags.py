"""Parse flags, mainly the soft-delete flag, which the site sends as a boolean, number or string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, isnan, lit, when
from pyspark.sql.types import NumericType

# Flag values that mean "deleted". Matching is case-insensitive and does not trim whitespace.
DELETED_FLAG_VALUES = ("true", "1", "t", "yes")


def parse_text_flag(text: Column) -> Column:
    """Parse a string flag as a boolean. Never returns null."""
    return text.isNotNull() & text.rlike(rf"(?i)\A({'|'.join(DELETED_FLAG_VALUES)})\z")


def parse_numeric_flag(number: Column) -> Column:
    """Return whether a number is nonzero after truncation toward zero. Null and NaN are false."""
    magnitude = F.abs(number.cast("double"))
    return number.isNotNull() & ~isnan(magnitude) & (magnitude >= 1)


def parse_flag_column(df: DataFrame, col_name: str = "is_deleted") -> Column:
    """Parse a flag column of any type as a boolean, or return false if the column is missing."""
    if col_name not in df.columns:
        return lit(False)
    if isinstance(df.schema[col_name].dataType, NumericType):
        return parse_numeric_flag(col(col_name))
    return parse_text_flag(col(col_name).cast("string"))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
