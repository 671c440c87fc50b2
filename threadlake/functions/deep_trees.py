"""Flatten a JSON tree of any depth in a single pass, without recursion."""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from threadlake.functions.verbatim import JSON_STRING_PATTERN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(rf'{JSON_STRING_PATTERN}|[\[\]{{}}]|[^\s,:"\[\]{{}}]+')
_NODE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "level": pa.int32(),
        "enclosing_id": pa.string(),
        "json": pa.string(),
    }
)

Span = tuple[int, int]


def flatten_deep_tree(text: Column, children_key: str, max_depth: int | None) -> Column:
    """Flatten a valid JSON tree into nodes with ``path``, ``level``, ``enclosing_id`` and ``json``.

    Each child in a node's ``json`` is replaced by ``{}``, so the combined JSON is about the size of
    the input.
    """

    @arrow_udf(from_arrow_type(pa.list_(_NODE_TYPE)))
    def flatten_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tree in (tree.as_py() for batch in batches for tree in batch):
            yield pa.array(
                [list(_nodes(tree, children_key, max_depth))], pa.list_(_NODE_TYPE)
            )

    return flatten_trees(text)


def _nodes(text: str, children_key: str, max_depth: int | None) -> Iterator[tuple]:
    span_index = _index_child_spans(text)
    queue = deque(
        ("0", 0, None, span) for span in span_index[-1] if text[span[0]] == "{"
    )
    while queue:
        path, level, enclosing_id, (start, end) = queue.popleft()
        keys = (json.loads(text[slice(*span)]) for span in span_index[start][::2])
        value_spans = dict(zip(keys, span_index[start][1::2]))
        array_span = value_spans.get(children_key)
        elements = (
            span_index[array_span[0]]
            if array_span and text[array_span[0]] == "["
            else []
        )
        child_spans = {
            i: span for i, span in enumerate(elements) if text[span[0]] == "{"
        }

        bounds = [
            start,
            *(bound for span in child_spans.values() for bound in span),
            end,
        ]
        node_json = "{}".join(text[lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2]))
        yield path, level, enclosing_id, node_json
        if level != max_depth:
            node_id = (
                _scalar_text(text[slice(*value_spans["id"])])
                if "id" in value_spans
                else None
            )
            queue += (
                (f"{path}.{i}", level + 1, node_id, span)
                for i, span in child_spans.items()
            )


def _index_child_spans(text: str) -> dict[int, list[Span]]:
    """Map each array or object's start offset to its direct child spans; -1 is the top level."""
    span_index, stack = defaultdict(list), [-1]
    for token in _TOKEN.finditer(text):
        if token[0] in ("{", "["):
            stack.append(token.start())
        else:
            start = stack.pop() if token[0] in ("}", "]") else token.start()
            span_index[stack[-1]].append((start, token.end()))
    return span_index


def _scalar_text(value: str) -> str | None:
    if value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None if value.startswith(("{", "[", "null")) else value
