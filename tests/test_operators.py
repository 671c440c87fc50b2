"""Compare generic operators with brute-force results on random rows with ties, nulls and skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, length, lit, when

from tests.support import at, create_df, collect_sorted_tuples
from threadlake.operators.chains import traverse_chains
from threadlake.operators.cooccurrence import count_shared_members
from threadlake.operators.forests import find_roots, sum_over_ancestors
from threadlake.operators.joins import (
    find_hot_keys,
    bloom_prefilter,
    flag_matches,
    salted_join,
)
from threadlake.operators.keyed import apply_changes, insert_if_absent, detect_upserts
from threadlake.operators.ordered import (
    as_of_join,
    exact_median,
    sessionize_slots,
    versions,
)
from threadlake.runtime.session import settings


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.mark.parametrize("most_links_in_one_row", [0, 20, 1000])
def test_in_row_and_pointer_doubling_traversals_match(
    spark, rng, most_links_in_one_row
):
    chains = {"ring": {None: "1"} | {str(n): str(n % 70 + 1) for n in range(1, 71)}}
    chains["line"] = {None: "1"} | {str(n): str(n + 1) for n in range(1, 32)}
    for key in range(40):
        node_ids = [None, "", *"abcde"]
        chains[str(key)] = {
            node_id: rng.choice(node_ids) for node_id in node_ids if rng.random() < 0.85
        }
    expected = []
    for key, links in chains.items():
        visited, node = [], None
        while node in links and node not in visited:
            visited.append(node)
            node = links[node]
        expected += [(key, step, node) for step, node in enumerate(visited, 1)]

    rows = [(key, *link) for key, links in chains.items() for link in links.items()]
    links = create_df(
        spark, {"key": "string", "node": "string", "next": "string"}, rows
    )
    traversed_df = traverse_chains(links, "key", "node", "next", most_links_in_one_row)
    assert collect_sorted_tuples(traversed_df, "key", "step", "node") == sorted(
        expected
    )


@pytest.fixture
def forest(rng):
    """Return a parent map: a long path, a cycle with a tail, an orphaned path and random links."""
    parents = {f"l{n}": f"l{n - 1}" if n else None for n in range(130)}
    parents |= {f"r{n}": f"r{(n + 1) % 37}" for n in range(45)}
    parents |= {f"o{n}": f"o{n - 1}" for n in range(16)}
    parents |= {
        f"x{n}": rng.choice([None, f"x{rng.randrange(90)}", "l7"]) for n in range(80)
    }
    return parents | {"own": "own"}


def reference_ancestor_paths(parents):
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    return paths


def test_find_roots_returns_root_depth_and_descendant_count(spark, forest):
    paths = reference_ancestor_paths(forest)
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )
    expected = [
        (node, "cycle", None, None, None) for node in forest.keys() - paths.keys()
    ]
    for node, path in paths.items():
        status = "rooted" if forest[path[-1]] is None else "orphaned"
        expected.append(
            (node, status, path[-1], len(path) - 1, descendant_counts[node])
        )
    nodes_df = create_df(spark, {"id": "string", "parent_id": "string"}, forest.items())
    assert collect_sorted_tuples(find_roots(nodes_df)) == sorted(expected)


def test_sum_over_ancestors_accumulates_from_root(spark, forest):
    nodes_df = create_df(spark, {"id": "string", "parent_id": "string"}, forest.items())
    expected = {
        node: sum(map(len, path))
        for node, path in reference_ancestor_paths(forest).items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                sum_over_ancestors(nodes_df.withColumn("own", length("id")), "own")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "block", [timedelta(minutes=1), timedelta(minutes=7), timedelta(days=1)]
)
def test_versions_are_independent_of_block_size(spark, rng, block):
    rows = [
        (key, at(minutes=n), rng.choice(["x", "x", None]))
        for key in "ab"
        for n in range(60)
    ]
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][1], end_time, run[0][2], len(run)))
    df = create_df(
        spark, {"key": "string", "time": "timestamp", "name": "string"}, rows
    )
    assert (
        collect_sorted_tuples(versions(df, "key", "time", ["name"], block)) == expected
    )


def test_as_of_join_picks_latest_row_and_breaks_ties_by_max_value(spark, rng):
    def sample_key_and_time():
        return rng.choice([*"aaabc", None]), rng.choice(
            [None, *(at(n / 20) for n in range(60))]
        )

    history = [(*sample_key_and_time(), rng.randrange(5)) for _ in range(60)]
    events = [(n, *sample_key_and_time()) for n in range(150)]
    expected = []
    for event_id, key, time in events:
        candidates = [
            (t, v)
            for k, t, v in history
            if key and k == key and t and time and t <= time
        ]
        expected.append((event_id, key, time, *max(candidates, default=(None, None))))
    joined_df = as_of_join(
        create_df(spark, {"n": "int", "key": "string", "time": "timestamp"}, events),
        create_df(
            spark, {"key": "string", "since": "timestamp", "value": "int"}, history
        ),
        *("key", "time", "since"),
    )
    assert collect_sorted_tuples(joined_df) == expected


def test_gap_equal_to_timeout_continues_session(spark):
    times = [at(0), at(0), at(0.5), at(1, microseconds=1), at(1.4), at(1.8), at(5)]
    events_df = create_df(spark, {"time": "timestamp"}, [(time,) for time in times])
    slots_df = sessionize_slots(
        events_df, [], "time", timedelta(minutes=30), count("*").alias("n")
    )
    assert collect_sorted_tuples(slots_df.groupBy("started_at").sum("n")) == [
        (at(0), 3),
        (times[3], 3),
        (at(5), 1),
    ]


def test_exact_median(spark, rng):
    values_by_key = {
        str(size): [rng.randrange(-9, 9) for _ in range(size)] for size in range(1, 12)
    }
    values_by_key["close"] = [10**9 + rng.randrange(500) for _ in range(1000)]
    values_by_key["apart"] = [0] * 50 + [10**12] * 50
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    medians_df = exact_median(
        create_df(spark, {"key": "string", "value": "bigint"}, rows), "key", "value"
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_count_shared_members_across_multiple_blocks(spark, rng):
    rows = [
        (str(rng.randrange(3000)), rng.choice([*"aaaabcdé", None])) for _ in range(9000)
    ]
    members = {group: {m for m, g in rows if g == group} for group in "abcdé"}
    expected = [(a, b, len(members[a] & members[b])) for a in members for b in members]
    df = create_df(spark, {"member": "string", "group": "string"}, [*rows, (None, "a")])
    assert collect_sorted_tuples(count_shared_members(df, "member", "group")) == sorted(
        expected
    )


def test_insert_if_absent_keeps_first_write_within_and_across_runs(spark):
    schema = {"key": "string", "arrival": "int"}
    incoming_df = create_df(
        spark, schema, [("new", 2), ("new", 1), ("new", 1), ("stored", 0)]
    )
    existing_df = create_df(spark, schema, [("stored", 9)])
    assert collect_sorted_tuples(
        insert_if_absent(incoming_df, existing_df, "key", "arrival")
    ) == [("new", 1)]


def test_upsert_updates_only_on_strictly_newer_version(spark):
    existing_df = create_df(
        spark, {"key": "int", "version": "int", "old": "int"}, [(1, 5, 0), (2, 5, 0)]
    )
    incoming_df = create_df(
        spark, {"key": "int", "version": "int"}, [(1, 5), (2, 6), (3, 0)]
    )
    changes_df = detect_upserts(
        existing_df, incoming_df.withColumn("new", lit(1)), "key", "version"
    )
    assert collect_sorted_tuples(changes_df, "key", "action") == [
        (2, "updated"),
        (3, "inserted"),
    ]
    expected = [(1, 5, 0, None), (2, 6, None, 1), (3, 0, None, 1)]
    assert (
        collect_sorted_tuples(apply_changes(existing_df, changes_df, "key")) == expected
    )


def test_joins_preserve_duplicates_and_never_match_null_keys(spark):
    facts_df = create_df(
        spark, {"key": "string", "n": "int"}, [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    keys_df = create_df(spark, {"key": "string"}, [("a",), (None,)])
    flagged_df = flag_matches(facts_df, keys_df, "key", "hit")
    assert collect_sorted_tuples(flagged_df, "n", "hit") == [
        (1, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted_tuples(salted_join(facts_df, keys_df, "key", "n", 4)) == [
        ("a", 1),
        ("a", 1),
    ]


def test_hot_keys_exceed_one_percent_of_rows_or_average_partition_size(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 353, -2)
        .when(bucket < 358, -3)
        .when(bucket < 900, col("id"))
    )
    assert find_hot_keys(spark.range(1_500_000).select(key.alias("key")), "key") == [
        -1,
        None,
        -2,
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert find_hot_keys(spark.range(1_500_000).select(key.alias("key")), "key")[
            3:
        ] == [-3]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    facts_df = spark.range(400_000)
    keys_df = spark.range(0, 400_000, 2)
    counts_by_parity = dict(
        bloom_prefilter(facts_df, keys_df, "id")
        .groupBy(col("id") % 2)
        .count()
        .collect()
    )
    assert counts_by_parity[0] == 200_000 and counts_by_parity.get(1, 0) < 200


def test_count_shared_members_when_groups_exceed_one_matrix_product(spark):
    rows = [(str(n // 3), str(n)) for n in range(2400)]
    df = create_df(spark, {"member": "string", "group": "string"}, rows).coalesce(1)
    expected = [(str(a), str(a // 3 * 3 + n), 1) for a in range(2400) for n in range(3)]
    assert collect_sorted_tuples(count_shared_members(df, "member", "group")) == sorted(
        expected
    )
