"""The ingest job: store the landed responses for IDs that are pending in the ledger.

There are no transactions, so consistency depends on write order. Rows are saved before their ID is
marked complete, and saving skips keys that already exist. An interrupted run leaves its unfinished
IDs pending, and the next run replays them without creating duplicates.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlake.operators.joins import bloom_prefilter, lookup_join
from threadlake.operators.keyed import insert_if_absent
from threadlake.plans.ingest.ledger import (
    build_entries,
    build_new_entries,
    get_pending_ids,
)
from threadlake.plans.ingest.pages import get_reachable_pages
from threadlake.plans.ingest.responses import (
    ARRIVAL_ORDER,
    get_first_valid_responses,
    validate_responses,
    explode_page_comments,
    with_bodies,
)
from threadlake.runtime.scratch import materialize, scratch_scope
from threadlake.runtime.session import run_concurrently
from threadlake.sources.id_list import read_id_list
from threadlake.sources.raw_store import RawStore, merge_ledger_entries

log = logging.getLogger(__name__)


class IngestTask(ABC):
    """Base class for ingesting one kind of response.

    Construction plans what to store and writes nothing to the store. Planning uses narrow rows, so
    response bodies are never shuffled by post. Set ``few`` when the responses are small relative to
    the store, as in a micro-batch. The ledger and stored keys are then prefiltered to the batch's
    keys, so neither is shuffled in full.
    """

    kind: str
    table: str
    status_column: str

    def __init__(
        self, store: RawStore, responses: DataFrame, few: bool = False
    ) -> None:
        self.store, self.few = store, few
        self.responses = responses.filter(col("kind") == self.kind)
        ledger = merge_ledger_entries(
            self._stored_beside(self.responses, "fetch_status", "post_id")
        )
        pending_ids = materialize(get_pending_ids(ledger, self.status_column))
        self.judged = materialize(
            validate_responses(self.responses, only=pending_ids).drop("body")
        )

    @abstractmethod
    def new_rows(self) -> DataFrame:
        """Return the raw rows that are not yet in the store."""

    @abstractmethod
    def finished_ids(self) -> DataFrame:
        """Return the distinct pending IDs that will be complete once the new rows are saved."""

    def save(self) -> int:
        """Append the new raw rows."""
        return self.store.append(self.table, self.new_rows())

    def reject(self) -> int:
        """Append the invalid responses to the rejects table."""
        invalid_responses = self.judged.dropna(subset=["reason"])
        new_rejects = self._absent(
            invalid_responses, "rejects", "response_id", *ARRIVAL_ORDER
        )
        return self.store.append("rejects", with_bodies(new_rejects, self.responses))

    def mark(self) -> int:
        """Set the ledger's status flag for the finished IDs."""
        return self.store.append(
            "fetch_status", build_entries(self.finished_ids(), self.status_column)
        )

    def _absent(
        self, candidates: DataFrame, table: str, key: str, *order_by: str
    ) -> DataFrame:
        candidates = materialize(candidates) if self.few else candidates
        stored = self._stored_beside(candidates, table, key)
        return insert_if_absent(candidates, stored, key, *order_by)

    def _stored_beside(self, incoming: DataFrame, table: str, key: str) -> DataFrame:
        """Return a superset of the stored rows that share a key with ``incoming``."""
        stored = self.store.read(table)
        return bloom_prefilter(stored, incoming, key) if self.few else stored


class CommentIngestTask(IngestTask):
    """Store the top-level comments from every page reachable in a pending post's cursor chain."""

    kind, table, status_column = "comments", "comments", "comment_fetched"

    def __init__(
        self, store: RawStore, responses: DataFrame, few: bool = False
    ) -> None:
        super().__init__(store, responses, few)
        self.reached = materialize(get_reachable_pages(self.judged))

    def new_rows(self) -> DataFrame:
        pages = lookup_join(
            self.responses, self.reached.select("response_id"), "response_id"
        )
        return self._absent(
            explode_page_comments(pages),
            self.table,
            "comment_id",
            *ARRIVAL_ORDER,
            "position",
        )

    def finished_ids(self) -> DataFrame:
        return self.reached.filter(~col("has_more")).select("post_id")


class PostIngestTask(IngestTask):
    """Store each pending ID's earliest valid response, keyed by the response's ``post_key``."""

    kind, table, status_column = "post", "posts", "post_fetched"

    def new_rows(self) -> DataFrame:
        candidates = get_first_valid_responses(self.judged).select(
            col("post_key").alias("post_id"), *ARRIVAL_ORDER
        )
        new_posts = self._absent(candidates, self.table, "post_id", *ARRIVAL_ORDER)
        return with_bodies(new_posts, self.responses).withColumnRenamed(
            "body", "raw_data"
        )

    def finished_ids(self) -> DataFrame:
        return self.judged.dropna(subset=["post_key"]).select("post_id").distinct()


MODES = {
    "comments": (CommentIngestTask,),
    "posts": (PostIngestTask,),
    "both": (CommentIngestTask, PostIngestTask),
}


def seed_store(store: RawStore, id_file: str) -> int:
    """Create the store if needed, add the listed IDs to its ledger and return how many are new."""
    ids = read_id_list(store.spark, id_file)
    store.create()
    return store.append(
        "fetch_status", build_new_entries(store.read("fetch_status"), ids)
    )


def plan_tasks(
    store: RawStore, responses: DataFrame, mode: str = "both", few: bool = False
) -> list[IngestTask]:
    """Return the ingest tasks for ``mode``, comments first."""
    task_factories = (
        partial(task_cls, store, responses, few) for task_cls in MODES[mode]
    )
    return run_concurrently(store.spark, *task_factories)


def run_tasks(
    tasks: list[IngestTask], stop_before_marking: str | None = None
) -> dict[str, int]:
    """Save each task's rows, then mark its IDs complete. Return the row count written per step."""
    counts = {}
    for task in tasks:
        saved, rejected = run_concurrently(task.store.spark, task.save, task.reject)
        counts |= {f"{task.table}_saved": saved, f"{task.table}_rejected": rejected}
        if task.table == stop_before_marking:
            break
        counts[f"{task.table}_marked"] = task.mark()
    log.info("Ingested: %s", counts)
    return counts


def ingest(
    spark: SparkSession,
    id_file: str,
    responses: DataFrame,
    store_dir: str,
    mode: str = "both",
    stop_before_marking: str | None = None,
) -> dict[str, int]:
    """Add the listed IDs to a store's ledger and store the responses for its pending IDs.

    ``mode`` is ``comments``, ``posts`` or ``both``. Stored rows are never replaced. Responses for
    unknown or finished IDs are ignored, invalid ones go to the rejects table, and an ID without a
    valid response stays pending without blocking the others.

    ``stop_before_marking`` names a raw table and ends the run after its rows are saved but before
    the ledger is updated. Use it to test recovery from the worst-case failure point.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; use one of {', '.join(MODES)}")
    store = RawStore(spark, store_dir)
    with scratch_scope():
        ids_added = seed_store(store, id_file)
        counts = run_tasks(plan_tasks(store, responses, mode), stop_before_marking)
    return {"ids_added": ids_added} | counts
