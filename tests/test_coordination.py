"""Test coordinated account detection against a pairwise comparison of synthetic comments."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from tests.support import at, create_df, collect_sorted_tuples
from threadlake.plans.network.coordination import find_coordinated_pairs

COMMENT_SCHEMA = {
    "id": "string",
    "fetch_at": "timestamp",
    "author_id": "string",
    "post_id": "string",
    "created_at": "timestamp",
}


def create_comments_df(spark, comments):
    rows = [
        (str(n), at(9), *author_and_post, at(seconds=offset))
        for n, (*author_and_post, offset) in enumerate(comments)
    ]
    return create_df(spark, COMMENT_SCHEMA, rows)


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("least_posts", [1, 2, 3])
def test_coordinated_pairs_match_brute_force(spark, least_posts):
    rng, comments = random.Random(0), []
    for post in rng.choices("pqrstuv", [9, 9, 4, 2, 1, 1, 1], k=600):
        offset = 30 * rng.randrange(40) + rng.choice([0, 1e-6])
        comments.append((str(int(rng.expovariate(1 / 25))), post, offset))
    posts_by_author = defaultdict(set)
    posts_by_pair = defaultdict(set)
    for (a, post, base_offset), (b, other_post, offset) in permutations(comments, 2):
        posts_by_author[a].add(post)
        if a < b and post == other_post and round(abs(base_offset - offset), 6) <= 60:
            posts_by_pair[a, b].add(post)
    counts = [
        (a, b, len(shared_posts), len(posts_by_author[a]), len(posts_by_author[b]))
        for (a, b), shared_posts in posts_by_pair.items()
    ]
    expected = sorted(
        (*row, row[2] / min(row[3:])) for row in counts if row[2] >= least_posts
    )
    assert expected
    assert (
        collect_sorted_tuples(
            find_coordinated_pairs(
                create_comments_df(spark, comments), least_posts=least_posts
            )
        )
        == expected
    )


def test_large_thread_does_not_cause_quadratic_shuffle(spark):
    comments = [
        (str(n), post, n % 60) for n in range(1500) for post in ("crowded", f"own{n}")
    ]
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    pairs = collect_sorted_tuples(
        find_coordinated_pairs(
            create_comments_df(spark, [*comments, ("1", "own0", 60)])
        )
    )
    assert pairs == [("0", "1", 2, 2, 3, 1.0)]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 1000 * len(comments)
