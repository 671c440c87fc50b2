"""Streaming jobs for posts and comments."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from threadlake import schemas
from threadlake.functions.time import to_micros, micros_between, utc_hour
from threadlake.operators.joins import lookup_join, flag_matches, salted_join
from threadlake.operators.keyed import union_by_name
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.ready import POST_VALUE_COLUMNS, post_columns
from threadlake.plans.prepare.rules import COMMENT_WINDOW, COMMUNITY_KEY
from threadlake.plans.prepare.screening import (
    POST_RULE_KEYS,
    author_is_deleted,
    get_latest_snapshots,
)
from threadlake.runtime.scratch import materialize_with_count
from threadlake.runtime.session import get_shuffle_partitions
from threadlake.sources.batches import BatchTable, UpsertTable
from threadlake.streaming.job import AggregatingJob, ForeachBatchJob, StreamJob


class LatestAuthorsStream(AggregatingJob):
    """Maintain each comment author's latest snapshot by fetch time, regardless of arrival order."""

    inputs = (schemas.RAW_COMMENTS,)
    keys = ("id",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        fields = (
            "is_deleted",
            "author.id",
            "author.name",
            "author.karma",
            "author.deletedAt",
        )
        is_deleted = author_is_deleted().alias("deleted")
        snapshot = struct("fetch_at", "author.name", "author.karma", is_deleted)
        sort_key = struct(-unix_micros("fetch_at"), "id", "root_id", "path")
        return (
            expand_comments(df, *fields)
            .filter(~col("flagged") & isnotnull("id") & isnotnull("author.id"))
            .groupBy(col("author.id").alias("author_id"))
            .agg(
                min_by(snapshot, sort_key).alias("latest"),
                count("*").alias("sightings"),
            )
            .select(col("author_id").alias("id"), "latest.*", "sightings")
        )


class ReadyPostsStream(ForeachBatchJob):
    """Incrementally maintain the ready posts, matching a full rebuild from all raw posts so far.

    A newer author snapshot can remove or restore previously published posts, so all unflagged
    posts are retained. Each batch evaluates its own posts and re-evaluates earlier posts only if
    their author's deletion status changed in that batch.
    """

    inputs = (schemas.RAW_POSTS,)

    def __init__(
        self, spark: SparkSession, folder: str, community_key: str = COMMUNITY_KEY
    ) -> None:
        super().__init__(spark, folder)
        self.community_key = community_key
        self.unflagged = BatchTable(spark, f"{folder}/unflagged_posts")
        self.authors = UpsertTable(spark, f"{folder}/authors", ["author_id"])
        self.table = UpsertTable(spark, f"{folder}/table", ["id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fields = (*POST_RULE_KEYS, *POST_VALUE_COLUMNS, "community")
        posts = expand_posts(batch_df, *fields, community_key=self.community_key)
        self.unflagged.write(posts.filter("NOT flagged"), batch_id)
        affected_df = self.unflagged.read([batch_id])

        status_changed = col("was_deleted") != author_is_deleted()
        authors_df, num_changed = materialize_with_count(
            self._authors_of(affected_df, batch_id), where=status_changed
        )
        self.authors.upsert(authors_df.drop("was_deleted"), batch_id)
        if batch_id and num_changed:
            previous_posts_df = self.unflagged.read(range(batch_id))
            changed_authors_df = authors_df.filter(status_changed)
            affected_df = affected_df.unionByName(
                lookup_join(
                    previous_posts_df, changed_authors_df, "author_id", "left_semi"
                )
            )

        deleted_authors_df = authors_df.filter(author_is_deleted())
        evaluated_df = flag_matches(
            affected_df, deleted_authors_df, "author_id", "withdrawn"
        )
        ready_df = evaluated_df.filter("NOT withdrawn").select(*post_columns())
        self.table.upsert(ready_df, batch_id, removed=evaluated_df.filter("withdrawn"))

    def result(self) -> DataFrame:
        return self.table.read()

    def _authors_of(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Return each batch author's latest snapshot, with the prior status as ``was_deleted``."""
        incoming_df = posts.select(
            col("author.id").alias("author_id"), "id", "fetch_at", "author"
        )
        author_ids_df = (
            incoming_df.select("author_id").union(posts.select("author_id")).distinct()
        )
        previous_df = (
            self.authors.read(batch_id - 1, among=author_ids_df)
            if batch_id
            else incoming_df.limit(0)
        )
        latest_df = get_latest_snapshots(
            union_by_name([incoming_df, previous_df]).filter(isnotnull("author_id")),
            "author",
        )
        return flag_matches(
            latest_df,
            previous_df.filter(author_is_deleted()),
            "author_id",
            "was_deleted",
        )


class CommentsInWindowStream(StreamJob):
    """Emit unflagged comments made within two days of an unflagged post, whichever arrives first.

    Both sides of the stream-stream join stay in the state store indefinitely, since a watermark
    would drop late matches. The join key is salted to spread comments on ``busy_posts`` across all
    partitions. Any other post may become a hot key, so its salt count is the square root of the
    partition count. The state depends on these settings, so they are persisted in the job
    directory on the first run and reused on restart.
    """

    inputs = (schemas.RAW_POSTS, schemas.RAW_COMMENTS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        busy_posts: Sequence[str] = (),
        community_key: str = COMMUNITY_KEY,
    ) -> None:
        super().__init__(spark, folder)
        self.busy_posts = busy_posts
        self.community_key = community_key

    def salts(self) -> Column:
        """Return a column with the number of salt buckets for each ``post_id``."""
        config_table = BatchTable(self.spark, f"{self.folder}/salts")
        if not config_table.batches():
            config_df = self.spark.range(1, numPartitions=1).select(
                lit(get_shuffle_partitions(self.spark)).alias("partitions"),
                lit(list(self.busy_posts)).cast("array<string>").alias("busy_posts"),
            )
            config_table.write(config_df, 0)
        num_partitions, busy_posts, _ = config_table.read().first()
        is_hot_key = col("post_id").isin(busy_posts)
        return when(is_hot_key, 4 * num_partitions).otherwise(
            math.isqrt(num_partitions)
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        raw_posts, raw_comments = streams
        is_valid = ~col("flagged") & isnotnull("id") & isnotnull("created")
        fields = ("created_at", "is_deleted", "community.id")
        posts = expand_posts(
            raw_posts, *fields, community_key=self.community_key
        ).filter(is_valid)
        posts = posts.select(
            col("id").alias("post_id"),
            col("created").alias("posted"),
            col("community.id").alias("community_id"),
        )
        expanded_df = expand_comments(
            raw_comments, "post_id", "created_at", "is_deleted"
        ).filter(is_valid)
        comments = expanded_df.select(
            "root_id", col("id").alias("comment_id"), "post_id", "created"
        )
        matched_df = (
            salted_join(comments, posts, "post_id", "root_id", self.salts())
            .withColumn("delay_us", micros_between("posted", "created"))
            .filter(col("delay_us").between(0, to_micros(COMMENT_WINDOW)))
            .select("root_id", "comment_id", "post_id", "community_id", "delay_us")
        )
        return matched_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table")


class CommunityHourlyStream(AggregatingJob):
    """Compute exact distinct counts of comments and commenters per community and hour.

    Structured Streaming does not support distinct aggregations, so each row is exploded into its
    comment ID and author ID, which are deduplicated per community and hour and then counted. The
    stream-static join to ``posts`` is salted for ``busy_posts``, which may change between runs.
    """

    inputs = (schemas.ARCHIVE_COMMENTS,)
    keys = ("community_id", "hour_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        posts: DataFrame,
        busy_posts: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.communities = posts.select(col("id").alias("post_id"), "community_id")
        self.busy_posts = busy_posts

    def aggregate(self, df: DataFrame) -> DataFrame:
        ids_by_metric = create_map(
            lit("comments"), "id", lit("commenters"), "author_id"
        )
        metrics = ("comments", "commenters")
        count_exprs = (
            count_if(col("counts") == metric).alias(metric) for metric in metrics
        )
        return (
            salted_join(df, self.communities, "post_id", "id", only=self.busy_posts)
            .select(
                "community_id",
                utc_hour("created_at").alias("hour_start"),
                explode(ids_by_metric).alias("counts", "name"),
            )
            .dropna()
            .dropDuplicates()
            .groupBy(*self.keys)
            .agg(*count_exprs)
        )
