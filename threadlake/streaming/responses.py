"""Streaming jobs over the responses written by a running collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadlake import schemas
from threadlake.functions.json import is_json_object
from threadlake.operators.joins import bloom_prefilter, lookup_join
from threadlake.operators.keyed import union_with_label
from threadlake.plans.ingest.job import run_tasks, plan_tasks
from threadlake.plans.ingest.ledger import get_store_progress
from threadlake.plans.ingest.pages import (
    deduplicate_pages,
    get_pagination_status,
    validate_pages,
)
from threadlake.plans.ingest.responses import (
    explode_page_comments,
    filter_parseable,
    with_bodies,
)
from threadlake.runtime import files
from threadlake.runtime.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from threadlake.sources.batches import BatchTable, UpsertTable
from threadlake.sources.parts import MultipartTable
from threadlake.sources.raw_store import RawStore
from threadlake.streaming.job import AggregatingJob, ForeachBatchJob, StreamJob


class IngestStream(ForeachBatchJob):
    """Ingest responses into a raw store as they arrive. Seed its ledger before each start.

    A post's pages may arrive in different micro-batches, and a late page can fill a pagination
    gap. Pages of incomplete posts are therefore buffered and reread whenever another page of the
    same post arrives. The buffer is compacted every ``repark_every`` batches by rewriting all
    pending pages, so reads scale with the backlog rather than the full history. ``repark_every``
    must not change for a given folder.

    An ID may be seeded after its responses have been consumed. On startup, existing responses for
    IDs added since the previous start are replayed into the stream.
    """

    inputs = (schemas.RESPONSES,)

    def __init__(
        self, spark: SparkSession, folder: str, store_dir: str, repark_every: int = 20
    ) -> None:
        super().__init__(spark, folder)
        self.store = RawStore(spark, store_dir)
        self.parked = BatchTable(spark, f"{folder}/parked_pages")
        self.repark_every = repark_every
        self.known_ids = MultipartTable(
            spark, f"{folder}/known_ids", {"post_id": "string"}
        )
        self.recalled = MultipartTable(spark, f"{folder}/recalled", schemas.RESPONSES)

    def start(self, *landing_dirs: str, **options) -> StreamingQuery:
        self._recall(
            self.spark.read.schema(schemas.to_table_ddl(schemas.RESPONSES)).parquet(
                *landing_dirs
            )
        )
        return super().start(*landing_dirs, **options)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        reader = self.spark.readStream.schema(streams[0].schema).option(
            "recursiveFileLookup", True
        )
        return super().writer(
            streams[0].unionByName(reader.parquet(self.recalled.path))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = batch_df
        should_compact = batch_id % self.repark_every == 0
        if batch_id:
            last_compaction_id = (batch_id - 1) // self.repark_every * self.repark_every
            buffered_pages = self.parked.read(range(last_compaction_id, batch_id)).drop(
                "_batch"
            )
            required_pages = (
                buffered_pages
                if should_compact
                else lookup_join(
                    buffered_pages,
                    _get_post_ids_with_comment_pages(batch_df),
                    "post_id",
                )
            )
            responses = batch_df.unionByName(required_pages)
        comments_task, posts_task = plan_tasks(self.store, responses, few=True)
        pages = deduplicate_pages(comments_task.judged)
        pending_pages = lookup_join(
            pages, comments_task.finished_ids(), "post_id", "left_anti"
        )
        pages_to_buffer = with_bodies(
            pending_pages, responses if should_compact else batch_df
        )
        self.parked.write(pages_to_buffer.select(*schemas.RESPONSES), batch_id)
        run_tasks([comments_task, posts_task])

    def result(self) -> DataFrame:
        return get_store_progress(self.store)

    def _recall(self, responses: DataFrame) -> None:
        """Queue existing responses for newly seeded IDs for replay.

        Responses are written before their IDs are marked as known, so an interruption can cause
        duplicates but no data loss.
        """
        has_run = files.exists(self.spark, self.known_ids.path)
        with scratch_scope():
            ids = (
                self.store.read("fetch_status")
                .select("post_id")
                .subtract(self.known_ids.read())
            )
            new_ids, count = materialize_with_count(ids)
            if count or not has_run:
                responses_to_replay = lookup_join(
                    bloom_prefilter(responses, new_ids, "post_id"), new_ids, "post_id"
                )
                self.recalled.append(
                    responses_to_replay if has_run else responses.limit(0)
                )
                self.known_ids.append(new_ids)


class ChainStatusStream(ForeachBatchJob):
    """Track whether each post's pagination chain is complete, broken, cyclic or pending.

    A post can have any number of pages, so its page links are stored as table rows rather than a
    single state store value. Each micro-batch traverses only the chains it affects.
    """

    inputs = (schemas.RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.links = UpsertTable(spark, f"{folder}/links", ["post_id", "page_cursor"])
        self.table = UpsertTable(spark, f"{folder}/table", ["post_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pages = materialize(validate_pages(batch_df))
        affected_ids = _get_post_ids_with_comment_pages(new_pages)
        existing_pages = (
            self.links.read(batch_id - 1, among=affected_ids)
            if batch_id
            else new_pages.limit(0)
        )
        pages = materialize(
            deduplicate_pages(
                union_with_label("age", {"old": existing_pages, "new": new_pages})
            )
        )
        self.links.upsert(pages.filter("age = 'new'").drop("age"), batch_id)
        status = get_pagination_status(affected_ids, pages, offered=F.sum("offered"))
        self.table.upsert(status.drop("last_cursor"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class FirstSeenCommentsStream(StreamJob):
    """Deduplicate top-level comments, emitting only the first occurrence of each.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch. An aggregation keeps the
    first, and identifies a comment as new when its earliest and latest batch timestamps match.
    """

    inputs = (schemas.RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/table")

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        occurrence = struct(
            "response_id", "position", "fetch_at", "post_id", "author_id", "upvotes"
        )
        seen_in_one_batch = F.min("batch_time") == F.max("batch_time")
        new_comments = (
            explode_page_comments(
                filter_parseable(streams[0], "comments"), "author_id", "upvotes"
            )
            .withColumn("batch_time", current_timestamp())
            .groupBy("comment_id")
            .agg(F.min(occurrence).alias("copy"), seen_in_one_batch.alias("new"))
            .filter("new")
            .select("comment_id", "copy.*")
            .drop("position")
        )
        return new_comments.writeStream.outputMode("update").foreachBatch(
            self.table.write
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("_batch")


class CrawlProgressStream(AggregatingJob):
    """Count responses, bytes and unparseable bodies in 1-hour windows sliding every 15 minutes."""

    inputs = (schemas.RESPONSES,)
    keys = ("window_start", "kind")

    def aggregate(self, responses: DataFrame) -> DataFrame:
        size = coalesce(octet_length("body"), lit(0)).alias("size")
        is_unparseable = (~is_json_object(col("body"))).alias("unreadable")
        return (
            responses.select("response_id", "kind", "fetch_at", size, is_unparseable)
            .dropDuplicates(["response_id"])
            .groupBy(window("fetch_at", "1 hour", "15 minutes"), "kind")
            .agg(
                F.count("*").alias("responses"),
                F.sum("size").alias("body_bytes"),
                count_if("unreadable").alias("unreadable"),
            )
            .select(col("window.start").alias("window_start"), "*")
            .drop("window")
        )


def _get_post_ids_with_comment_pages(responses: DataFrame) -> DataFrame:
    return responses.filter(col("kind") == "comments").select("post_id").distinct()
