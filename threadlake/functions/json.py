"""Strict parsing of JSON whose fields may be missing or of any type.

``from_json`` coerces any value in a string field to text, so the string ``"false"`` becomes
indistinguishable from the boolean, and ``"[1]"`` from the array. Where that matters, the JSON is
parsed again with its strings marked (see ``_mark_strings``). The second parse is conditional, so
it runs only for ambiguous values.

Nesting depth is unlimited, and number literals are preserved exactly (see ``verbatim``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_values,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadlake.functions.binding import let
from threadlake.functions.verbatim import (
    may_parse_lossily,
    may_exceed_max_depth,
    quote_values,
)
from threadlake.schemas import Fields, to_type_ddl

# Add this string field to a schema to detect input that the parser had to skip.
CORRUPT_RECORD_COLUMN = "_unread"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Matches falsy JSON literals other than null and the empty string.
_FALSY_PATTERN = r"\A(false|-?0(\.0+)?([eE][-+]?\d+)?|\[\s*]|\{\s*})\z"


def parse(text: Column, fields: Fields | str, fragile: Column | None = None) -> Column:
    """Parse the given fields. A type mismatch yields null without affecting sibling fields.

    An array or object in a string field at the schema's deepest level is returned as JSON text.
    Callers that already ran ``may_parse_lossily`` on an enclosing document can pass the result as
    ``fragile``.
    """
    fragile = may_parse_lossily(text) if fragile is None else fragile
    return _parse_strict_json(
        when(fragile, quote_values(text, _schema_depth(fields))).otherwise(text), fields
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value. Never returns null.

    Only a single value is valid both as an object member and as the contents of an array.
    """
    as_member = concat(lit('{"v":'), text, lit("}"))
    as_element = concat(lit('{"v":['), text, lit("]}"))
    objects = when(_starts_with_object(text), array(text)).otherwise(
        array(as_member, as_element)
    )
    return forall(objects, is_json_object)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object. Never returns null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel derived from its hash. The second element contains the
    sentinel only if the text is exactly one complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"list":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    is_single_value = let(
        _parse_strict_json(
            wrapped,
            {"list": "array<struct<_seal: string>>", CORRUPT_RECORD_COLUMN: "string"},
        ),
        lambda parsed: parsed[CORRUPT_RECORD_COLUMN].isNull()
        & (get(parsed["list"], 1)["_seal"] == sentinel),
    )
    return (
        text.isNotNull() & _starts_with_object(text) & is_single_value.eqNullSafe(True)
    )


def top_level_keys(text: Column) -> Column:
    """Return the keys of a JSON object, or null for any other input."""
    return json_object_keys(
        when(may_exceed_max_depth(text), quote_values(text, 1)).otherwise(text)
    )


def members(text: Column) -> Column:
    """Return an object's top-level members as an array of ``key``, string ``value`` and ``type``.

    Duplicate keys keep their last value, as in ``parse``.
    """
    entries = zip_with(
        map_entries(parse(text, "map<string, string>")),
        map_values(parse(_mark_strings(text), "map<string, string>")),
        lambda entry, marked: entry.withField("type", _infer_marked_type(marked)),
    )
    return let(entries, _deduplicate_keys)


@dataclass(frozen=True)
class JsonValue:
    """A value returned by ``parse``, with its source JSON and its path in that document."""

    text: Column
    parsed: Column
    path: tuple[str, ...] = ()

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(self.text, self.parsed[key], (*self.path, key))

    def truthy(self) -> Column:
        """Return whether a string field is truthy: not null, false, 0, ``""``, ``[]`` or ``{}``."""
        return when(self.parsed.rlike(_FALSY_PATTERN), self._is_string()).otherwise(
            self.parsed.isNotNull() & (self.parsed != "")
        )

    def read(self, schema: Fields | str) -> Column:
        """Return the value, nulling out arrays and objects where the schema expects a string."""
        if not isinstance(schema, str):
            return struct(
                *(self[key].read(dtype).alias(key) for key, dtype in schema.items())
            )
        if schema != "string":
            return self.parsed
        # Using ``|`` would make the second parse a common subexpression that runs on every row.
        looks_nested = self.parsed.startswith("{") | self.parsed.startswith("[")
        return when(looks_nested, when(self._is_string(), self.parsed)).otherwise(
            self.parsed
        )

    def object(self) -> Column:
        """Return a string field's JSON text if its value is an object, otherwise null."""
        is_string = self._may_quote_object() & self._is_string()
        return when(self.parsed.startswith("{") & ~is_string, self.parsed)

    def objects(self) -> Column:
        """The objects in an ``array<string>`` field, as a list of ``position`` and ``text``."""
        marked = _extract_marked_value(self.text, self.path, "array<string>")
        elements = transform(
            when(self._may_quote_object(), marked).otherwise(self.parsed),
            lambda item, position: when(
                item.startswith("{"),
                struct(
                    position.alias("position"), get(self.parsed, position).alias("text")
                ),
            ),
        )
        return coalesce(array_compact(elements), array())

    def _is_string(self) -> Column:
        return (
            _extract_marked_value(self.text, self.path, "string")
            .startswith(" ")
            .eqNullSafe(True)
        )

    def _may_quote_object(self) -> Column:
        return self.text.contains('"{')


def object_at(text: Column, key: str) -> Column:
    """Return the JSON text of the object at a top-level key, or null if it is not an object."""
    return let(
        parse(text, {key: "string"}),
        lambda parsed: JsonValue(text, parsed)[key].object(),
    )


def type_at(text: Column, key: str) -> Column:
    """Return the JSON type at a top-level key, or null if the value is missing or null.

    The type is one of array, boolean, number, object or string.
    """
    return _infer_marked_type(_extract_marked_value(text, (key,), "string"))


def _extract_marked_value(
    text: Column, path: tuple[str, ...], schema: Fields | str
) -> Column:
    # A single value can skip lossless parsing: only its first character is needed, and a value
    # that fails to re-serialize cannot be a string.
    parse_fn = _parse_strict_json if schema == "string" else parse
    for key in reversed(path):
        schema = {f" {key}": schema}
    value = parse_fn(_mark_strings(text), schema)
    for key in path:
        value = value[f" {key}"]
    return value


def _mark_strings(text: Column) -> Column:
    """Prefix every string and key with a space.

    A space after an opening quote becomes part of the string. After a closing quote it is just
    whitespace between tokens, so the result is valid JSON with the same structure.
    """
    return replace(text, lit('"'), lit('" '))


def _infer_marked_type(marked: Column) -> Column:
    return let(
        substring(marked, 1, 1),
        lambda first_char: when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number"),
    )


def _parse_strict_json(text: Column, fields: Fields | str) -> Column:
    return from_json(text, to_type_ddl(fields), _STRICT_JSON_OPTIONS)


def _schema_depth(fields: Fields | str) -> int:
    """Return the maximum nesting depth of a schema."""
    return (
        fields.count("<")
        if isinstance(fields, str)
        else 1 + max(map(_schema_depth, fields.values()))
    )


def _starts_with_object(text: Column) -> Column:
    return text.startswith("{") | btrim(text, lit(" \t\r\n")).startswith("{")


def _deduplicate_keys(entries: Column) -> Column:
    keys, count = entries["key"], size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, count), entry["key"]),
    )
    return when(size(array_distinct(keys)) == count, entries).otherwise(deduplicated)
