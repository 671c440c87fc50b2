"""Build history tables from all snapshots. The ready tables keep only the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, unix_micros

from threadlake.operators.joins import lookup_join
from threadlake.operators.keyed import first_per_key, union_by_name
from threadlake.operators.ordered import as_of_join, versions
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.rules import COMMUNITY_KEY
from threadlake.plans.prepare.screening import author_is_deleted, snapshot_order
from threadlake.runtime.scratch import materialize


def build_author_versions(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's name, description, claimed and deleted flags."""
    author_fields = [
        f"author.{field}"
        for field in ("id", "name", "description", "isClaimed", "deletedAt")
    ]
    records = union_by_name(
        [
            expand_posts(raw_posts, *author_fields),
            expand_comments(raw_comments, *author_fields),
        ]
    )
    records_with_author = records.filter(isnotnull("author.id"))
    snapshots = first_per_key(
        records_with_author, ["author.id", "fetch_at"], *snapshot_order(records)
    ).select(
        col("author.id").alias("author_id"),
        "fetch_at",
        "author.name",
        "author.description",
        col("author.isClaimed").alias("is_claimed"),
        author_is_deleted().alias("deleted"),
    )
    tracked_columns = ["name", "description", "is_claimed", "deleted"]
    return versions(snapshots, "author_id", "fetch_at", tracked_columns)


def build_community_name_history(
    raw_posts: DataFrame, community_key: str = COMMUNITY_KEY
) -> DataFrame:
    """Return each community's observed (name, display name) pairs, flagging the current one."""
    recency = struct((-unix_micros("fetch_at")).alias("age"), "id")
    names = materialize(
        expand_posts(raw_posts, "community", community_key=community_key)
        .filter(isnotnull("community.id"))
        .groupBy(
            col("community.id").alias("community_id"),
            col("community.name").alias("name"),
            col("community.display_name").alias("display_name"),
        )
        .agg(
            count("*").alias("posts"),
            F.min("fetch_at").alias("first_seen"),
            F.max("fetch_at").alias("last_seen"),
            F.min(recency).alias("own_latest"),
        )
    )
    latest = names.groupBy("community_id").agg(F.min("own_latest").alias("latest"))
    return (
        lookup_join(names, latest, "community_id")
        .withColumn("is_current", col("own_latest") == col("latest"))
        .drop("own_latest", "latest")
    )


def join_karma_as_of_post(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """As-of join each unflagged post to its author's last karma snapshot fetched before posting."""
    author_fields = ("author.id", "author.karma")
    posts = materialize(
        expand_posts(raw_posts, *author_fields, "author_id", "created_at", "is_deleted")
    )
    snapshots = (
        union_by_name([posts, expand_comments(raw_comments, *author_fields)])
        .select(
            col("author.id").alias("author_id"),
            col("fetch_at").alias("snapshot_at"),
            "author.karma",
        )
        .filter(isnotnull("karma"))
    )
    unflagged_posts = posts.filter("NOT flagged").select(
        col("id").alias("post_id"), "author_id", col("created").alias("created_at")
    )
    return as_of_join(
        unflagged_posts, snapshots, "author_id", at="created_at", since="snapshot_at"
    )
