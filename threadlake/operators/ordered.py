"""Skew-resistant operators that depend on row order within a key.

A window partitioned only by key would sort a hot key in a single task. These operators split each
key's rows into consecutive blocks. Row-level windows are partitioned by key and block, and
key-level windows process only one summary row per block. The number of blocks is bounded by the
time span or value range, not by the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    log2,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from threadlake.functions.time import to_micros, micros_between, time_bucket
from threadlake.operators.keyed import union_by_name
from threadlake.runtime.scratch import materialize

TIME_BLOCK = timedelta(minutes=10)
_BLOCKS_PER_DOUBLING = 64


def sessionize_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Sessionize events by key, starting a new session after more than ``gap`` of inactivity.

    Events in one ``time_bucket`` of that width always share a session, so the result has one row
    per non-empty ``slot``, with its ``last_at``, the ``aggs`` and its session's ``started_at``.
    """
    buckets = events.groupBy(*keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("_first_at"), F.max(time_col).alias("last_at"), *aggs
    )
    key_window = Window.partitionBy(*keys).orderBy("slot")
    idle_micros = micros_between(lag("last_at").over(key_window), "_first_at")
    session_start = when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), col("_first_at")
    )
    return (
        buckets.withColumn("_start", session_start)
        .withColumn("started_at", F.max("_start").over(key_window))
        .drop("_first_at", "_start")
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    since: str,
    block_duration: timedelta = TIME_BLOCK,
) -> DataFrame:
    """Join each event to the latest history row with the same key and ``since <= at``.

    Timestamp ties are broken by the greatest values, in column order. Events with no match, a null
    key or a null timestamp are kept with null history columns. ``events`` is read more than once.
    """
    state = struct(
        since, *(name for name in history.columns if name not in (key, since))
    )
    grouped_history = history.dropna(subset=[key, since]).groupBy(
        key, col(since).alias("_at")
    )
    can_match = isnotnull(key) & isnotnull(at)
    timeline_parts = [
        events.filter(can_match).withColumn("_at", col(at)),
        materialize(grouped_history.agg(F.max(state).alias("_state"))),
    ]
    timeline = union_by_name(timeline_parts).withColumn(
        "_block", time_bucket("_at", block_duration)
    )

    key_window = Window.partitionBy(key).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_states = (
        timeline.groupBy(key, "_block")
        .agg(F.max("_state").alias("_state"))
        .select(key, "_block", F.max("_state").over(preceding_window).alias("_carried"))
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_at")
    joined = (
        timeline.withColumn("_latest", F.max("_state").over(block_window))
        .filter(isnull("_state"))
        .join(prior_states, [key, "_block"])
        .withColumn("_latest", coalesce("_latest", "_carried"))
        .select(*events.columns, "_latest.*")
    )
    return union_by_name([joined, events.filter(~can_match)])


def versions(
    df: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    block_duration: timedelta = TIME_BLOCK,
) -> DataFrame:
    """Build SCD Type 2 history by merging each key's consecutive rows with equal ``tracked_cols``.

    ``df`` must have one row per key and timestamp. Each ``version`` has a ``valid_from``, the next
    version's start as ``valid_to``, and its row count as ``sightings``. Comparisons are null-safe.
    """
    state = struct(*tracked_cols).alias("_state")
    block_window = Window.partitionBy(key, "_block").orderBy(time_col)
    runs = materialize(
        df.select(
            key, time_col, state, time_bucket(time_col, block_duration).alias("_block")
        )
        .withColumn("_changed", lag("_state").over(block_window) != col("_state"))
        .withColumn("_run", count_if("_changed").over(block_window))
        .groupBy(key, "_block", "_run", "_state")
        .agg(F.min(time_col).alias("_from"), count("*").alias("_rows"))
    )

    key_window = Window.partitionBy(key).orderBy("_block")
    is_new_version = ~lag("_last").over(key_window).eqNullSafe(col("_first"))
    base_versions = (
        runs.groupBy(key, "_block")
        .agg(
            min_by("_state", "_run").alias("_first"),
            max_by("_state", "_run").alias("_last"),
            F.max("_run").alias("_changes"),
        )
        .withColumn("_opened", is_new_version.cast("int") + col("_changes"))
        .select(
            key,
            "_block",
            (F.sum("_opened").over(key_window) - col("_changes")).alias("_base"),
        )
    )

    # Also emit each run under the previous version, since its start may be that version's valid_to.
    run_version = (col("_base") + col("_run")).cast("int")
    is_run_version = col("version") == run_version
    return (
        runs.join(base_versions, [key, "_block"])
        .withColumn("version", explode(array(run_version, run_version - 1)))
        .filter(col("version") > 0)
        .groupBy(key, "version")
        .agg(
            F.min(when(is_run_version, col("_from"))).alias("valid_from"),
            F.min(when(~is_run_version, col("_from"))).alias("valid_to"),
            F.max(when(is_run_version, col("_state"))).alias("_state"),
            F.sum(when(is_run_version, col("_rows"))).alias("sightings"),
        )
        .select(key, "version", "valid_from", "valid_to", "_state.*", "sightings")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` per key, excluding the current row.

    ``order_by`` must define a total order in which ``block_id`` is non-decreasing. Keys and block
    IDs must not be null. ``df`` is read twice.
    """
    blocked_df = df.withColumn("_block", block_id)
    block_keys = [*keys, "_block"]
    block_offset = F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy("_block")
    ) - col("_sum")
    block_sums = blocked_df.groupBy(*block_keys).agg(F.sum(value_col).alias("_sum"))
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(*order_by)
    ) - col(value_col)
    with_offsets = blocked_df.join(
        block_sums.select(*block_keys, block_offset.alias("_base")), block_keys
    )
    return with_offsets.select(
        *df.columns, (col("_base") + local_sum).alias(output_col)
    )


def filter_by_rank_range(
    df: DataFrame,
    key: str,
    block_id: Column,
    order_by: Sequence[Column | str],
    rank_bounds: Callable[[Column], tuple[Column, Column]],
    weight: Column | None = None,
) -> DataFrame:
    """Return rows whose exact rank within their key is in a range, along with the key's ``total``.

    ``rank_bounds`` maps that total to the first and last rank (1-based, inclusive). ``block_id``
    must be non-decreasing in ``order_by`` order. A row with a ``weight`` occupies that many ranks.
    Only blocks that overlap the range are sorted.
    """
    first_rank, last_rank = rank_bounds(col("total"))
    blocked_df = df.withColumns(
        {"_block": block_id, "_weight": lit(1) if weight is None else weight}
    )

    def overlaps_range(end_rank: Column, size: Column) -> Column:
        return (end_rank >= first_rank) & (end_rank - size < last_rank)

    key_window = Window.partitionBy(key)
    totals = {
        "total": F.sum("_size").over(key_window),
        "_end": F.sum("_size").over(key_window.orderBy("_block")),
    }
    overlapping_blocks = (
        blocked_df.groupBy(key, "_block")
        .agg(F.sum("_weight").alias("_size"))
        .withColumns(totals)
        .filter(overlaps_range(col("_end"), col("_size")))
    )
    local_rank = F.sum("_weight").over(
        Window.partitionBy(key, "_block").orderBy(*order_by)
    )
    return (
        blocked_df.join(overlapping_blocks, [key, "_block"])
        .withColumn("_through", col("_end") - col("_size") + local_rank)
        .filter(overlaps_range(col("_through"), col("_weight")))
        .select(*df.columns, "total")
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the middle two values for an even count.

    Nulls are ignored. This avoids Spark's built-in ``median``, which holds all of a key's distinct
    values in one buffer.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(key, value_col).count()
    block_id = floor(
        signum(value_col) * log2(1 + F.abs(value_col)) * _BLOCKS_PER_DOUBLING
    )

    def get_median_ranks(total: Column) -> tuple[Column, Column]:
        return floor((total + 1) / 2), floor(total / 2) + 1

    middle_rows = filter_by_rank_range(
        value_counts, key, block_id, [value_col], get_median_ranks, weight=col("count")
    )
    return middle_rows.groupBy(key).agg(avg(value_col).alias("median"))
