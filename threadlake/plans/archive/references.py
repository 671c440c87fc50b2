"""Check referential integrity across the archive's five tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from threadlake.operators.keyed import union_with_label
from threadlake.plans.archive.tables import (
    COMMENT_AUTHORS,
    COMMENTS,
    COMMUNITIES,
    POST_AUTHORS,
    POSTS,
    current_comments,
)
from threadlake.runtime.scratch import materialize

# Reference kind -> (source table, foreign key column, target table whose ``id`` it references).
FOREIGN_KEYS = {
    "post_author": (POSTS, "author_id", POST_AUTHORS),
    "post_community": (POSTS, "community_id", COMMUNITIES),
    "comment_post": (COMMENTS, "post_id", POSTS),
    "comment_parent": (COMMENTS, "parent_id", COMMENTS),
    "comment_author": (COMMENTS, "author_id", COMMENT_AUTHORS),
}


def find_dangling_references(archive: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``missing_id`` per ``kind``, with the count and lowest ID of its ``referrers``.

    Null foreign keys count as dangling, except for a comment's optional parent. References are
    aggregated by value before joining to the target table, so hot keys do not cause skew.
    """
    latest_comments = current_comments(archive[COMMENTS]).select(
        "id", "post_id", "parent_id", "author_id"
    )
    tables = {**archive, COMMENTS: materialize(latest_comments)}

    def find_missing_ids(source: str, column: str, target: str) -> DataFrame:
        source_df = (
            tables[source].dropna(subset=column)
            if column == "parent_id"
            else tables[source]
        )
        return (
            source_df.groupBy(col(column).alias("missing_id"))
            .agg(count("*").alias("referrers"), F.min("id").alias("example_id"))
            .join(
                tables[target].select(col("id").alias("missing_id")),
                "missing_id",
                "left_anti",
            )
        )

    return union_with_label(
        "kind",
        {
            kind: find_missing_ids(*foreign_key)
            for kind, foreign_key in FOREIGN_KEYS.items()
        },
    )
