"""Find candidate duplicates: word windows whose hash also occurs in an earlier document.

There is one window per word in the corpus, so windows are shuffled as compressed payloads rather
than rows. Each task deduplicates its windows locally and forwards only those from the earliest
document. This limits skew: even a passage shared by a third of all documents reaches its group
only once per sender.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from threadlake.llm.arrays import batch_slices, concat_ranges, find_runs
from threadlake.llm.text import word_windows

# Bytes of text whose windows a task keeps in memory at a time.
GROUP_BYTES = 8 << 20

_LOCATION_FIELDS = [("id", "<i8"), ("digest", "<i4"), ("start", "<i4")]
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("home", "<u4"), *_LOCATION_FIELDS])
_DUPLICATE_DTYPE = np.dtype(
    [
        *_LOCATION_FIELDS,
        *((f"source_{name}", dtype) for name, dtype in _LOCATION_FIELDS),
    ]
)
_PAYLOAD_SCHEMA = pa.schema(
    {"group": pa.int64(), "windows": pa.binary(), "repeats": pa.binary()}
)
_PAYLOAD_DDL = "group long, windows binary, repeats binary"
_PAIR_KEYS = ["id", "digest", "source_id", "source_digest", "shift"]
_PAIR_DDL = (
    "id long, digest int, source_id long, source_digest int, shift int, at array<int>"
)


def find_duplicate_windows(
    texts: DataFrame, width: int, groups: int, most_fan: int = 1024
) -> DataFrame:
    """Return a row for each window that also occurs under a smaller ``id``, with one such source.

    ``texts`` must have ``id``, ``digest`` and binary ``text`` columns. The window starts at word
    offset ``source_start`` in the source and at ``source_start + shift`` in its own text.

    Each window is hashed to one of about ``groups`` target groups, stored in its ``home`` field.
    With many groups, routing takes several shuffle stages, each resolving one digit of the group
    ID, so that no group's fan-in or fan-out exceeds ``most_fan``.

    ``home`` and ``hash`` use separate bits of the window's digest, so the collision probability
    per window stays around 1e-13 regardless of corpus size.
    """
    num_stages = max(1, math.ceil(math.log(groups, most_fan)))
    fan_out = math.ceil(groups ** (1 / num_stages))
    first_stride, *strides = (fan_out**stage for stage in reversed(range(num_stages)))

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), GROUP_BYTES
            ):
                windows = _hash_windows(batch[chunk], width, fan_out**num_stages)
                salt = int(windows["hash"].sum())
                yield from _route_payloads(
                    *_split_duplicates(windows), salt, first_stride
                ).to_batches()

    # Sort the input so that a retried task produces the same chunks, and thus the same payloads.
    payloads = texts.sortWithinPartitions("id", "digest").mapInArrow(
        build_payloads, _PAYLOAD_DDL
    )
    for stride in strides:
        payloads = _shuffle_payloads(payloads, stride)
    pairs = payloads.groupBy("group").applyInArrow(_aggregate_duplicates, _PAIR_DDL)
    return pairs.repartition("id", "digest").select(
        *_PAIR_KEYS, explode("at").alias("source_start")
    )


def _hash_windows(batch: pa.RecordBatch, width: int, num_groups: int) -> np.ndarray:
    digests = [
        b"".join(map(xxhash.xxh3_128_digest, word_windows(text.split(), width)))
        for text in batch["text"].to_pylist()
    ]
    digest_halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    counts = np.array([len(digest) // 16 for digest in digests])
    windows = np.empty(len(digest_halves), _WINDOW_DTYPE)
    windows["hash"], windows["home"] = (
        digest_halves[:, 0],
        digest_halves[:, 1] % num_groups,
    )
    windows["start"] = concat_ranges(np.zeros_like(counts), counts)
    for name in ("id", "digest"):
        windows[name] = np.repeat(batch[name].to_numpy(), counts)
    return windows


def _split_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into possible first occurrences and duplicates paired with their source."""
    indices = _find_duplicate_candidates(np.ascontiguousarray(windows["hash"]))
    order = np.lexsort(
        [windows[name][indices] for name in reversed(_WINDOW_DTYPE.names)]
    )
    indices = indices[order]
    candidates = windows[indices]
    starts, sizes = find_runs(candidates["hash"], candidates["home"])
    sources = np.repeat(candidates[starts], sizes)
    in_later_doc = candidates["id"] > sources["id"]
    is_repeated_record = np.ones(len(candidates), bool)
    is_repeated_record[
        find_runs(*(candidates[name] for name in _WINDOW_DTYPE.names))[0]
    ] = False

    mask = in_later_doc & ~is_repeated_record
    duplicates = np.empty(mask.sum(), _DUPLICATE_DTYPE)
    for name, _ in _LOCATION_FIELDS:
        duplicates[name], duplicates[f"source_{name}"] = (
            candidates[name][mask],
            sources[name][mask],
        )
    return np.delete(windows, indices[in_later_doc | is_repeated_record]), duplicates


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return indices of all duplicate hashes, plus a few false positives with the same low bits."""
    sorted_hashes = np.sort(hashes)
    bitmap = np.zeros(1 << 23, bool)
    bitmap[sorted_hashes[1:][np.diff(sorted_hashes) == 0] % len(bitmap)] = True
    return np.flatnonzero(bitmap[hashes % len(bitmap)])


def _route_payloads(
    windows: np.ndarray, duplicates: np.ndarray, salt: int, stride: int
) -> pa.Table:
    """Build payloads keyed by the digits of ``home`` down to ``stride``, with salted low digits.

    Duplicates can go to any group, so they are distributed evenly.
    """
    prefixes = windows["home"] // stride
    order = np.argsort(prefixes, kind="stable")
    starts, _ = find_runs(prefixes[order])
    if not len(starts):
        return _PAYLOAD_SCHEMA.empty_table()
    group_ids = prefixes[order[starts]].astype(np.int64) * stride + salt % stride
    window_payloads = [
        _compress_records(windows[idx]) for idx in np.split(order, starts[1:])
    ]
    duplicate_payloads = [
        _compress_records(chunk) for chunk in np.array_split(duplicates, len(starts))
    ]
    return pa.table(
        [group_ids, window_payloads, duplicate_payloads], schema=_PAYLOAD_SCHEMA
    )


def _read_payloads(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    windows, duplicates = _split_duplicates(
        _decompress_records(packs["windows"], _WINDOW_DTYPE)
    )
    return windows, np.concatenate(
        [duplicates, _decompress_records(packs["repeats"], _DUPLICATE_DTYPE)]
    )


def _shuffle_payloads(packs: DataFrame, stride: int) -> DataFrame:
    def merge_and_route(payloads: pa.Table) -> pa.Table:
        ordered = payloads.sort_by([("windows", "ascending"), ("repeats", "ascending")])
        return _route_payloads(
            *_read_payloads(ordered), payloads["group"][0].as_py(), stride
        )

    return packs.groupBy("group").applyInArrow(merge_and_route, _PAYLOAD_DDL)


def _aggregate_duplicates(packs: pa.Table) -> pa.Table:
    """Aggregate duplicate windows into one row per document, source and shift."""
    _, duplicates = _read_payloads(packs)
    columns = {name: duplicates[name] for name in _DUPLICATE_DTYPE.names}
    table = pa.table(
        columns | {"shift": duplicates["start"] - duplicates["source_start"]}
    )
    aggregated = table.group_by(_PAIR_KEYS, use_threads=False).aggregate(
        [("source_start", "list")]
    )
    return aggregated.rename_columns([*_PAIR_KEYS, "at"])


def _compress_records(records: np.ndarray) -> bytes:
    """Byte-transpose and compress records; the hashes account for most of the compressed size."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def _decompress_records(packs: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    buffers = (
        np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        for payload in packs
    )
    rows = [buffer.reshape(dtype.itemsize, -1).T.ravel() for buffer in buffers]
    return np.concatenate(rows).view(dtype)
