"""Filter the posts, comments and snapshots that go into the ready tables.

The result depends on the order of the filters:

1. drop flagged posts;
2. drop posts whose author's latest snapshot, among the remaining posts, is deleted;
3. drop flagged comments, but not their replies;
4. drop comments unless a row with the same ID was created within a retained post's time window;
5. drop comments whose author's latest snapshot, among the remaining comments, is deleted.

Each filter adds its result as a column, so audits and ready tables stay consistent. Comment
filters run on a narrow projection. Text and snapshot columns are materialized separately and
joined back once, for the selected rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from threadlake.functions.text import has_text
from threadlake.functions.time import to_micros, micros_between
from threadlake.operators.joins import find_hot_keys, flag_matches, salted_join
from threadlake.operators.keyed import first_per_key
from threadlake.plans.prepare.payloads import expand_comments, expand_posts
from threadlake.plans.prepare.rules import Rules
from threadlake.runtime.scratch import materialize, materialize_with_metrics
from threadlake.runtime.session import run_concurrently

POST_RULE_KEYS = (
    "author_id",
    "created_at",
    "is_deleted",
    "author.id",
    "author.deletedAt",
)
COMMENT_RULE_KEYS = ("post_id", *POST_RULE_KEYS)

_AUTHOR_STATE_FIELDS = ("id", "deletedAt")
_NARROW_COLUMNS = (
    *(
        "root_id",
        "root_post_id",
        "path",
        "level",
        "id",
        "post_id",
        "author_id",
        "fetch_at",
    ),
    *("created_at", "created", "is_deleted", "flagged"),
)


@dataclass(frozen=True)
class FilterResult:
    """All posts or all comments, with views before and after the deleted-author filter.

    The ``eligible`` column of ``rows`` indicates whether a row passed all earlier filters.
    If ``whole`` is set, ``rows`` is a narrow projection of it, with ``_row`` as the join key.
    Only ``retained``, ``authors`` and ``retained_authors`` join back to the full rows.
    """

    rows: DataFrame
    whole: DataFrame | None = None

    @cached_property
    def deleted_author_ids(self) -> DataFrame:
        """The ``author_id`` of each author whose latest snapshot is deleted, computed once."""
        states_df = self.eligible.withColumn("author", _author_state())
        deleted_df = get_latest_snapshots(states_df, "author").filter(
            author_is_deleted()
        )
        return materialize(deleted_df.select(col("author.id").alias("author_id")))

    @property
    def judged(self) -> DataFrame:
        """All rows, with ``by_deleted_author`` true where ``author_id`` is a deleted author."""
        if "by_deleted_author" in self.rows.columns:
            return self.rows
        return flag_matches(
            self.rows, self.deleted_author_ids, "author_id", "by_deleted_author"
        )

    @property
    def eligible(self) -> DataFrame:
        """The rows that pass every filter before the author filter."""
        return self.rows.filter("eligible")

    @property
    def retained(self) -> DataFrame:
        """The rows that pass every filter."""
        return self._attach(
            self.judged.filter(col("eligible") & ~col("by_deleted_author"))
        )

    @property
    def authors(self) -> DataFrame:
        """The eligible row with the latest snapshot of each author."""
        return self._attach(get_latest_snapshots(self.eligible, "author"))

    @property
    def retained_authors(self) -> DataFrame:
        """The rows of ``authors`` whose snapshot is not deleted."""
        return self.authors.filter(~author_is_deleted())

    def settled(self, **metrics: Column) -> tuple[FilterResult, dict[str, Any]]:
        """Materialize the filter results for reuse and compute ``metrics`` in the same pass."""
        materialized_df, metric_values = materialize_with_metrics(
            self.judged, **metrics
        )
        return FilterResult(materialized_df, self.whole), metric_values

    def _attach(self, df: DataFrame) -> DataFrame:
        return df if self.whole is None else self.whole.join(df, "_row", "left_semi")


def author_is_deleted() -> Column:
    """Return whether the embedded author has a ``deletedAt`` value, which need not be a date."""
    return has_text(col("author.deletedAt"))


def snapshot_order(df: DataFrame) -> list[Column]:
    """Return the sort order: latest fetch, then smallest post or comment ID, then tree position."""
    tiebreakers = (
        asc_nulls_last(name) for name in ("id", "root_id", "path") if name in df.columns
    )
    return [desc("fetch_at"), *tiebreakers]


def get_latest_snapshots(df: DataFrame, entity: str) -> DataFrame:
    """Return the row with the latest snapshot of each embedded ``author`` or ``community``.

    Rows with a missing snapshot or a null snapshot ID are grouped as one additional entity.
    """
    return first_per_key(df, [f"{entity}.id"], *snapshot_order(df))


def filter_posts(posts: DataFrame) -> FilterResult:
    """Apply the post filters to expanded posts, which must include the ``POST_RULE_KEYS``."""
    return FilterResult(materialize(posts).withColumn("eligible", ~col("flagged")))


def find_busy_posts(stored_comments: DataFrame) -> list[str]:
    """Return the hot post IDs with a large share of the comments, without parsing payloads."""
    return find_hot_keys(stored_comments, "post_id")


def classify_comment_timing(
    comments: DataFrame, posts: DataFrame, window: timedelta, busy_posts: Sequence[str]
) -> DataFrame:
    """Add each comment's ``delay_us`` since its post and its ``placement`` relative to the window.

    ``placement`` is ``within`` (bounds inclusive), ``before_post`` or ``too_late``, or ``no_post``
    or ``no_time`` if the delay is unknown. The join is salted for ``busy_posts`` to reduce skew.
    """
    post_times_df = posts.select(
        col("id").alias("post_id"),
        col("created").alias("_posted"),
        lit(True).alias("_known"),
    )
    delay = micros_between("_posted", "created")
    placement = (
        when(isnull("_known"), "no_post")
        .when(delay.isNull(), "no_time")
        .when(delay < 0, "before_post")
        .when(delay > to_micros(window), "too_late")
        .otherwise("within")
    )
    joined_df = salted_join(
        comments, post_times_df, "post_id", "root_id", how="left", only=busy_posts
    )
    return joined_df.withColumns({"delay_us": delay, "placement": placement}).drop(
        "_posted", "_known"
    )


def materialize_if_wide(comments: DataFrame) -> DataFrame:
    """Materialize comments with a ``_row`` ID if they have fields that the filters do not need."""
    author_fields = comments.schema["author"].dataType.names
    is_wide = set(comments.columns) - {*_NARROW_COLUMNS, "author"} or set(
        author_fields
    ) - {*_AUTHOR_STATE_FIELDS}
    if "_row" in comments.columns or not is_wide:
        return comments
    return materialize(comments.withColumn("_row", monotonically_increasing_id()))


def screen_both(
    posts: Callable[[], DataFrame],
    comments: Callable[[], DataFrame],
    raw_comments: DataFrame,
    window: timedelta,
) -> dict[str, FilterResult]:
    """Run the ``posts`` and ``comments`` expansion functions concurrently and filter the output."""

    def expand_and_filter_posts() -> tuple[FilterResult, DataFrame]:
        result = filter_posts(posts())
        return result, result.retained

    (post_result, retained_posts_df), comments_df, busy_posts = run_concurrently(
        raw_comments.sparkSession,
        expand_and_filter_posts,
        lambda: materialize_if_wide(comments()),
        partial(find_busy_posts, raw_comments),
    )
    return {
        "posts": post_result,
        "comments": filter_comments(comments_df, retained_posts_df, window, busy_posts),
    }


def filter_comments(
    comments: DataFrame, posts: DataFrame, window: timedelta, busy_posts: Sequence[str]
) -> FilterResult:
    """Filter expanded comments against the retained posts. Requires the ``COMMENT_RULE_KEYS``."""
    wide_df, comments = None, materialize_if_wide(comments)
    if "_row" in comments.columns:
        narrow_columns = (name for name in _NARROW_COLUMNS if name in comments.columns)
        wide_df = comments
        comments = wide_df.select(
            "_row", *narrow_columns, _author_state().alias("author")
        )
    classified_df = materialize(
        classify_comment_timing(comments, posts, window, busy_posts)
    )
    is_live = ~col("flagged") & isnotnull("id")
    in_window = col("placement") == "within"
    # Only IDs with duplicates both inside and outside the window need a cross-row lookup.
    conflicting_ids_df = (
        classified_df.filter(is_live)
        .groupBy("id")
        .agg((bool_or(in_window) & ~bool_and(in_window)).alias("_split"))
        .filter("_split")
    )
    marked_df = flag_matches(
        classified_df, materialize(conflicting_ids_df), "id", "_split"
    )
    is_eligible = is_live & (in_window | col("_split"))
    return FilterResult(
        marked_df.withColumn("eligible", is_eligible).drop("_split"), wide_df
    )


def prepare_posts(
    raw_posts: DataFrame, *keys: str, rules: Rules = Rules()
) -> FilterResult:
    """Expand and filter raw posts, extracting ``keys`` in addition to those the rules need."""
    posts = expand_posts(
        raw_posts, *POST_RULE_KEYS, *keys, community_key=rules.community_key
    )
    return filter_posts(posts)


def classify_live_comment_timing(
    raw_posts: DataFrame, raw_comments: DataFrame, *keys: str, rules: Rules = Rules()
) -> DataFrame:
    """Return unflagged comments with the given keys and their timing relative to retained posts."""
    keys = ("post_id", "created_at", "is_deleted", *keys)
    posts, comments = run_concurrently(
        raw_posts.sparkSession,
        lambda: prepare_posts(raw_posts).retained,
        partial(expand_comments, raw_comments, *keys, max_depth=rules.max_depth),
    )
    live_df = comments.filter("NOT flagged")
    return classify_comment_timing(
        live_df, posts, rules.window, find_busy_posts(raw_comments)
    )


def prepare_posts_and_comments(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    *comment_keys: str,
    post_keys: Sequence[str] = (),
    rules: Rules = Rules(),
) -> dict[str, FilterResult]:
    """Return the ``posts`` and ``comments`` filter results, also extracting the given keys."""
    post_keys = (*POST_RULE_KEYS, *post_keys)
    comment_keys = (*COMMENT_RULE_KEYS, *comment_keys)
    return screen_both(
        partial(expand_posts, raw_posts, *post_keys, community_key=rules.community_key),
        partial(
            expand_comments, raw_comments, *comment_keys, max_depth=rules.max_depth
        ),
        raw_comments,
        rules.window,
    )


def _author_state() -> Column:
    return struct(*(f"author.{field}" for field in _AUTHOR_STATE_FIELDS))
