"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from threadlake.llm.bit_planes import find_hamming_pairs
from threadlake.llm.components import find_connected_components
from threadlake.llm.simhash import SimHash, bucket_masks, fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 20, 63])
def test_bit_slicing_finds_exact_hamming_pairs_per_bucket(radius):
    rng = random.Random(radius)
    base_value = rng.getrandbits(64)
    values = [
        flip_random_bits(base_value, rng.choice([0, 1, 2, 3, 5, 12, 64]), rng)
        for _ in range(300)
    ]
    bucket_ends = np.repeat([1, 64, 65, 131, 300], [1, 63, 1, 66, 169])
    batches = find_hamming_pairs(np.array(values, np.uint64), bucket_ends, radius)
    actual = sorted(pair for left, right in batches for pair in zip(left, right))
    candidate_pairs = (
        pair for pair in combinations(range(300), 2) if pair[1] < bucket_ends[pair[0]]
    )
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [1, 10**8, 10**11])
def test_near_duplicate_fingerprints_share_bucket_at_any_scale(count):
    rng = random.Random(0)
    masks = bucket_masks(count, 4)
    for diff_bits in (flip_random_bits(0, 4, rng) for _ in range(2000)):
        assert any(diff_bits & mask == 0 for mask in masks)
    assert count >> min((mask % 2**64).bit_count() for mask in masks) <= 4096


def test_fingerprint_does_not_truncate_long_text():
    text = "same old words again " * 12_000 + generate_text(random.Random(1), 20_000)
    assert fingerprint(text.encode(), 4) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("tile_size", [8192, 4])
def test_clusters_match_brute_force_with_and_without_tiling(spark, tile_size):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "A B C",
        "a\tb\nc",
        "É é",
        "é é",
        *(generate_text(rng, 60) for _ in range(20)),
    ]
    original = generate_text(rng, 500).split()
    for _ in range(120):
        edited = list(original)
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(500)] = generate_text(rng, 1)
        texts.append(" ".join(edited))
    rng.shuffle(texts)

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    actual = collect_by_id(
        SimHash(tile_size=tile_size).classes(
            with_conflicting_columns(corpus(spark, texts))
        )
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_components(fingerprints, edges)


def test_connected_components_span_multiple_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-(2**63), n) for n in range(1000, 1200)]
        + [(7, 7)]
    )
    edges_df = spark.createDataFrame(
        edges + [(2000, 2001)] * 2, "source long, target long"
    )
    labels = dict(find_connected_components(edges_df, links_per_task=100).collect())
    components = [range(301), [-(2**63), *range(1000, 1200)], [2000, 2001]]
    assert [len({labels[node] for node in component}) for component in components] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3


def test_deduplicate_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(n), 50) for n in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (2, d),
        (9, d),
    ]
    rows += [(3, None), (4, "")]
    ids, texts = zip(*rows)
    deduplicated_df = SimHash().deduplicate(
        with_conflicting_columns(corpus(spark, texts, ids))
    )
    assert set(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == {
        (5, a),
        (5, b),
        (None, c),
        (2, d),
        (3, None),
    }
    assert deduplicated_df.count() == 5
    assert_conflicting_columns_preserved(deduplicated_df)
