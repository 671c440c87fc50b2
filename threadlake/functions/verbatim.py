"""Make Spark's JSON parser return values exactly as they appear in the source.

The parser re-serializes any array, object or number that it reads into a string field. This
round-trips every floating-point literal through a double and fails beyond 1,000 levels of nesting.
Strings are copied unchanged, so values at risk of either problem are quoted before parsing.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    lit,
    octet_length,
    replace,
    when,
)

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_MAX_SAFE_BRACKETS = 1000
# Matches number literals that may not round-trip through a double: those with an exponent, a
# trailing zero, a very large or small magnitude, or many digits.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?+(?=\d++[.eE][-+\deE]*+\s*+[,}\]])"
    r"(?:[\d.]++[eE]|\d++\.\d+0\b|\d{8}|0\.000|\d++\.\d{9})"
)
_NEXT_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN})*+[\[\]{{}}]'
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN}|-?\d++(?![.eE]))*+)([-+.\deE]++)'
)
# Valid JSON never contains this character unescaped.
_DELIMITER_SQL = "chr(1)"

# Split the text after every bracket. A bracket's depth is derived from its index among all brackets
# and its index ``k`` among the opening (or closing) ones, so no running sum is needed.
_SEGMENTS_SQL = f"""
    transform(regexp_extract_all(source, r'{_NEXT_BRACKET_PATTERN}', 0), (t, n) -> (n AS at, t AS text))"""
_INSERT_DELIMITERS_SQL = rf"""
    array_join(sort_array(concat(
        transform(filter(pieces, p -> right(p.text, 1) IN ('[', '{{')), (p, k) -> (
            p.at, if(2 * k - p.at = depth, regexp_replace(p.text, r'.\z', {_DELIMITER_SQL} || '$0'), p.text)
        )),
        transform(filter(pieces, p -> right(p.text, 1) IN (']', '}}')), (p, k) -> (
            p.at, if(p.at - 2 * k - 1 = depth, p.text || {_DELIMITER_SQL}, p.text)
        ))
    )).col2, '')"""
_QUOTE_VALUES_SQL = f"""
    array_join(transform(
        split(transform(array({_SEGMENTS_SQL}), pieces -> {_INSERT_DELIMITERS_SQL})[0], {_DELIMITER_SQL}),
        (part, n) -> if(
            n % 2 = 1,
            btrim(to_json(array(part)), '[]'),
            regexp_replace(part, r'{_NEXT_FLOAT_PATTERN}', '$1"$2"')
        )
    ), '')"""


def may_exceed_max_depth(text: Column) -> Column:
    """Return whether ``text`` has enough brackets to exceed the depth limit. Never returns null."""
    size = octet_length(text)
    stripped_size = octet_length(replace(replace(text, lit("[")), lit("{")))
    return when(
        size > 2 * _MAX_SAFE_BRACKETS, size - stripped_size > _MAX_SAFE_BRACKETS
    ).otherwise(False)


def may_parse_lossily(text: Column) -> Column:
    """Return whether re-serializing a value in ``text`` could fail or alter it."""
    return text.rlike(_LOSSY_NUMBER_PATTERN) | may_exceed_max_depth(text)


def quote_values(text: Column, depth: int) -> Column:
    """Quote all floating-point literals, and the arrays and objects at nesting level ``depth``."""
    return call_function("zip_with", array(text), lit([depth]), _build_quote_lambda())[
        0
    ]


@cache
def _build_quote_lambda() -> Column:
    return expr(f"(source, depth) -> {_QUOTE_VALUES_SQL}")
