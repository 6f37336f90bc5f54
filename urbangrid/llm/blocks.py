"""Documents in hashed blocks: the unit in which numpy code reads texts inside Spark tasks.

A block holds a few megabytes of whole documents, chosen by a hash of the id, so a hot
source or a group of copies spreads over all blocks. Keys found in a block (hashes of
short passages) are sent on once per block, with a count, however often they occur in it:
no key, however common, ever gathers more rows than there are blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20

#: White space that separates words: space and the control characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)

KEYS_SCHEMA = "bucket int, block int, keys binary, counts binary"
FOUND_SCHEMA = "block int, keys binary, totals binary"


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts, which set the number of blocks and buckets."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def in_blocks(docs: DataFrame, total_bytes: int, id_col: str = "doc_id", text_col: str = "text",
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Id, text and block of every document; other columns are left out, so none can clash."""
    n = total_bytes // block_bytes + 1
    doc_id = F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.pmod(F.xxhash64(doc_id), F.lit(n)).cast("int").alias("block"))


def power_of_two(n: float) -> int:
    return 1 << max(0, int(np.ceil(np.log2(max(n, 1)))))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    h = h ^ (h >> np.uint64(32))
    h *= _ODD_2
    h ^= h >> np.uint64(29)
    return h


def ordered(table: pa.Table) -> pa.Table:
    """The block's documents by id, then text: the same order each time the block is read."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def ids_of(table: pa.Table) -> np.ndarray:
    """Document ids; a null id counts as the largest."""
    return pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()


def bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array with the offsets of each; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"").combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among each `width` consecutive ones."""
    span = 1
    while span * 2 <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - (width - span)], h[width - span:]) if width > span else h


def whole_windows(ends: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first n positions begin a window of `length` inside one document."""
    step = np.zeros(n + 1, np.int32)
    holds = np.diff(ends) >= length
    step[ends[:-1][holds]] += 1
    np.subtract.at(step, ends[1:][holds] - length + 1, 1)
    return np.cumsum(step[:-1]) > 0


def runs(keys: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last index of each run of equal keys among the valid positions."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.empty(len(keys), bool)
    change[0] = True
    np.not_equal(keys[1:], keys[:-1], out=change[1:])
    change[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(keys))
    keep = valid[first]
    return first[keep], last[keep]


def spread(keys: np.ndarray) -> np.ndarray:
    """The first 64-bit part of each key, remixed: its top bits are even over all buckets."""
    return (keys[:, 0] if keys.ndim > 1 else keys) * _ODD_1


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each key."""
    bits = int(buckets).bit_length() - 1
    return (spread(keys) >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)


def group_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of one- or two-part keys and where each distinct key begins in it."""
    parts = keys.reshape(len(keys), -1)
    order = np.argsort(parts[:, 0], kind="stable") if parts.shape[1] == 1 else np.lexsort(parts.T[::-1])
    if not len(order):
        return order, order
    s = parts[order]
    return order, np.flatnonzero(np.append(True, (s[1:] != s[:-1]).any(axis=1)))


def key_rows(block: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the block's distinct keys and how often each occurs in it."""
    order, starts = group_starts(keys)
    counts = np.diff(np.append(starts, len(order))).astype(np.uint32)
    distinct = keys[order[starts]]
    bucket = by_bucket(distinct, buckets)
    order = np.argsort(bucket, kind="stable")
    distinct, counts, bucket = distinct[order], counts[order], bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    ends = np.append(cuts[1:], len(bucket)).astype(np.int64)
    return pa.table({
        "bucket": pa.array(bucket[cuts], pa.int32()),
        "block": pa.array(np.full(len(cuts), block), pa.int32()),
        "keys": pa.array([distinct[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    })


def repeated_keys(keyed: DataFrame, parts: int = 1) -> DataFrame:
    """Send back to each block those of its keys that occur twice or more in all blocks, with totals."""

    def found(table: pa.Table) -> pa.Table:
        blobs = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(blobs), np.uint64).reshape(-1, parts)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        order, starts = group_starts(keys)
        sums = np.add.reduceat(counts[order], starts)
        total = np.empty(len(keys), np.int64)
        total[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
        ends = np.cumsum([len(b) // (8 * parts) for b in blobs])
        blocks, out, totals = [], [], []
        for block, a, b in zip(table["block"].to_pylist(), np.append(0, ends[:-1]), ends):
            again = total[a:b] > 1
            if again.any():
                blocks.append(block)
                out.append(keys[a:b][again].tobytes())
                totals.append(total[a:b][again].tobytes())
        return pa.table({"block": pa.array(blocks, pa.int32()), "keys": pa.array(out, pa.binary()),
                         "totals": pa.array(totals, pa.binary())})

    return keyed.groupBy("bucket").applyInArrow(found, FOUND_SCHEMA)


def found_keys(table: pa.Table, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The repeated keys that came back to a block, and their totals."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64).reshape(-1, parts)
    return keys, np.frombuffer(b"".join(table["totals"].to_pylist()), np.int64)


def look_up(keys: np.ndarray, found: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Total of each key among the found ones, 0 where it is not among them."""
    if not len(found) or not len(keys):
        return np.zeros(len(keys), np.int64)
    both = np.concatenate([found, keys.reshape(len(keys), -1)])
    order, starts = group_starts(both)
    value = np.zeros(len(both), np.int64)
    value[:len(found)] = totals
    best = np.maximum.reduceat(value[order], starts)
    out = np.empty(len(both), np.int64)
    out[order] = np.repeat(best, np.diff(np.append(starts, len(order))))
    return out[len(found):]


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Positions that lie in a window of `length` beginning at a marked start."""
    n = np.cumsum(starts, dtype=np.int64)
    n[length:] -= n[:-length].copy()
    return n > 0


def spans_per_doc(removed: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Removed positions and maximal removed runs of each document."""
    total = np.append(0, np.cumsum(removed, dtype=np.int64))
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    inner = ends[:-1][ends[:-1] < len(removed)]
    begins[inner] = removed[inner]
    runs_ = np.append(0, np.cumsum(begins, dtype=np.int64))
    return np.diff(total[ends]), np.diff(runs_[ends])
