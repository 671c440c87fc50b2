"""Flatten JSON objects that nest objects of their own kind."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    inline,
    lit,
    raise_error,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from threadlake.functions.binding import let
from threadlake.functions.deep_trees import flatten_deep_tree
from threadlake.functions.json import CORRUPT_RECORD_COLUMN, JsonValue, is_json, parse
from threadlake.functions.text import preview
from threadlake.functions.verbatim import may_parse_lossily, may_exceed_max_depth
from threadlake.operators.parsing import compute_once
from threadlake.schemas import Fields, to_type_ddl

_NODE_FIELDS = {
    "path": "string",
    "level": "int",
    "enclosing_id": "string",
    "json": "string",
}
_SHALLOW_DEPTH_LIMIT = 64


class TreeReader:
    """List the objects of the JSON tree in a column, down to ``max_depth`` or without end.

    Each comes with:

    * ``path``: ``0`` for the root, else the parent's path, a dot and the position in its list;
    * ``level``: 0 for the root;
    * ``enclosing_id``: the ``id`` of the parent, which ``fields`` must include;
    * ``json`` and ``parsed``: the object's text, and its ``fields`` and ``children``. Of the
      children in these, only the number and the positions are certain.

    Nothing is shuffled. A tree that cannot be parsed is an error rather than a tree cut short.
    """

    def __init__(
        self, text: str, fields: Fields, children: str, max_depth: int | None
    ) -> None:
        if max_depth is not None and max_depth < 0:
            raise ValueError(f"max_depth must not be negative: {max_depth}")
        self._column, self._text = text, col(text)
        self._fields = {
            **fields,
            children: "array<string>",
            CORRUPT_RECORD_COLUMN: "string",
        }
        self._children = children
        self._max_depth = max_depth
        self._nodes_type = (
            f"array<{to_type_ddl({**_NODE_FIELDS, 'parsed': self._fields})}>"
        )

    def read(
        self, rows: DataFrame, emit: Callable[[Column], Column] = inline
    ) -> DataFrame:
        """Add what ``emit`` makes of each row's objects, listed level by level: by default, rows.

        Unfolding reads a node again for each level above it. Where that could be many levels, the
        few trees with brackets enough are instead cut up in a single pass.
        """
        if self._max_depth is not None and self._max_depth <= _SHALLOW_DEPTH_LIMIT:
            return rows.select("*", emit(self._unfolded))
        deep = may_exceed_max_depth(self._text)
        valid = when(is_json(self._text), self._text).otherwise(self._refusal())
        places = flatten_deep_tree(col("_cut"), self._children, self._max_depth)
        cut_up = compute_once(
            compute_once(rows.filter(deep), "_cut", valid), "_cut", places
        )
        return (
            rows.filter(~deep)
            .select("*", emit(self._unfolded))
            .unionByName(
                cut_up.select("*", emit(self._parsed(col("_cut")))).drop("_cut")
            )
        )

    @cached_property
    def _unfolded(self) -> Column:
        """A struct type cannot recurse, so children stay text until their own level is read."""
        # Every level opens a list, so the number of brackets bounds the depth.
        brackets = regexp_count(self._text, lit(r"\["))
        steps = brackets if self._max_depth is None else lit(self._max_depth)
        top = _build_node_struct(lit("0"), lit(0), lit(None), self._text)

        def unfold(fragile: Column) -> Column:
            def descend(levels: Column, _step: Column) -> Column:
                deepest = element_at(levels, -1)
                below = self._parsed(
                    flatten(transform(deepest, self._places_below)), fragile
                )
                return when(size(deepest) > 0, array_append(levels, below)).otherwise(
                    levels
                )

            roots = self._parsed(array(top), fragile).cast(self._nodes_type)
            start = array(F.filter(roots, self._is_readable)).cast(
                f"array<{self._nodes_type}>"
            )
            return aggregate(array_repeat(lit(0), steps), start, descend, flatten)

        return let(may_parse_lossily(self._text), unfold)

    def _parsed(self, places: Column, fragile: Column | None = None) -> Column:
        def with_fields(place: Column) -> Column:
            return place.withField(
                "parsed", parse(place["json"], self._fields, fragile)
            )

        return transform(places, with_fields)

    def _places_below(self, parent: Column) -> Column:
        value = JsonValue(parent["json"], parent["parsed"])
        below = transform(
            value[self._children].objects(),
            lambda child: _build_node_struct(
                concat_ws(".", parent["path"], child["position"]),
                parent["level"] + 1,
                value["id"].read("string"),
                child["text"],
            ),
        )
        return when(size(value[self._children].parsed) > 0, below).otherwise(array())

    def _is_readable(self, root: Column) -> Column:
        sound = root["parsed"][CORRUPT_RECORD_COLUMN].isNull() | is_json(root["json"])
        return when(sound, root["parsed"].isNotNull()).otherwise(self._refusal())

    def _refusal(self) -> Column:
        opening = lit(f"{self._column} is not valid JSON: ")
        return raise_error(concat(opening, preview(self._text)))


def _build_node_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, _NODE_FIELDS)))
