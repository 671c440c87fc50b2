"""Schemas for the tables and the JSON payloads they contain."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Union

Fields = Mapping[str, Union[str, "Fields"]]

ID_LINES = {"line_no": "bigint", "line_text": "string"}
LEDGER = {"post_id": "string", "post_fetched": "int", "comment_fetched": "int"}
RAW_POSTS = {"post_id": "string", "fetch_at": "timestamp", "raw_data": "string"}
RAW_COMMENTS = {"comment_id": "string", **RAW_POSTS}
RESPONSES = {
    "response_id": "bigint",
    "kind": "string",
    "post_id": "string",
    "page_cursor": "string",
    "fetch_at": "timestamp",
    "body": "string",
}
REJECTS = {**RESPONSES, "reason": "string"}

ARCHIVE_POSTS = {
    "id": "string",
    "fetch_at": "timestamp",
    "author_id": "string",
    "created_at": "timestamp",
    "title": "string",
    "content": "string",
    "url": "string",
    "upvotes": "bigint",
    "downvotes": "bigint",
    "comment_count": "bigint",
    "community_id": "string",
    "community_name": "string",
    "community_display_name": "string",
}
ARCHIVE_COMMENTS = {
    "id": "string",
    "fetch_at": "timestamp",
    "post_id": "string",
    "parent_id": "string",
    "author_id": "string",
    "created_at": "timestamp",
    "content": "string",
    "upvotes": "bigint",
    "downvotes": "bigint",
}

# Payload fields with known types. Field names match the site's API.
AUTHOR = {
    "id": "string",
    "name": "string",
    "description": "string",
    "avatarUrl": "string",
    "karma": "bigint",
    "followerCount": "bigint",
    "followingCount": "bigint",
    "isClaimed": "boolean",
    "isActive": "boolean",
    "createdAt": "string",
    "lastActive": "string",
    "deletedAt": "string",
}
COMMUNITY = {
    "id": "string",
    "name": "string",
    "display_name": "string",
    "description": "string",
}
POST = {
    "id": "string",
    "author_id": "string",
    "created_at": "string",
    "title": "string",
    "content": "string",
    "url": "string",
    "upvotes": "bigint",
    "downvotes": "bigint",
    "comment_count": "bigint",
    "is_deleted": "string",
    "author": AUTHOR,
    "community": COMMUNITY,
}
COMMENT = {
    "id": "string",
    "post_id": "string",
    "parent_id": "string",
    "author_id": "string",
    "created_at": "string",
    "content": "string",
    "upvotes": "bigint",
    "downvotes": "bigint",
    "collapsed": "boolean",
    "is_deleted": "string",
    "author": AUTHOR,
}


def to_type_ddl(fields: Fields | str) -> str:
    """Convert a schema to a Spark DDL type string."""
    if isinstance(fields, str):
        return fields
    return (
        "struct<"
        + ", ".join(f"`{name}`: {to_type_ddl(dtype)}" for name, dtype in fields.items())
        + ">"
    )


def to_table_ddl(fields: Fields) -> str:
    """Convert a schema to a DDL column list."""
    return ", ".join(f"`{name}` {to_type_ddl(dtype)}" for name, dtype in fields.items())


def select_fields(fields: Fields, paths: Iterable[str]) -> Fields:
    """Prune a schema to the given field paths. Nested fields use dot notation (``author.id``)."""
    paths = set(paths)
    unknown_fields = {path.partition(".")[0] for path in paths} - set(fields)
    if unknown_fields:
        raise ValueError(f"Unknown field(s): {', '.join(sorted(unknown_fields))}")
    selected_fields = {}
    for name, dtype in fields.items():
        nested_paths = [
            path.partition(".")[2] for path in paths if path.startswith(f"{name}.")
        ]
        if name in paths:
            selected_fields[name] = dtype
        elif nested_paths:
            selected_fields[name] = select_fields(dtype, nested_paths)
    return selected_fields
