"""Remove passages of a minimum number of words that occur more than once in the collection.

Method: level-wise doubling. Short word windows are looked up first; only where they
repeat is the window of twice the length looked up, and so on until the minimum length,
where a repeat is final, or until no candidate survives.

Below the final length one window stands for each passage: the one with the smallest
hash among those inside it, so equal passages look up the same one and a level sends on
a fraction of the positions. Each block of documents sends a window once with its count.
The final windows are compared by 128-bit hashes of two independent word hashes.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from urbangrid.llm import blocks as B

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"

SLICES_AT_ONCE = 1 << 16

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(8)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, B.power_of_two(n + 1))[:n + 1]


def _sums(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each slice of the values, whatever its place; slices come in order."""
    out = np.empty(len(first), np.uint64)
    inverse = pow(base, -1, 1 << 64)
    for i in range(0, len(first), SLICES_AT_ONCE):  # small steps stay in the processor's cache
        a, b = first[i:i + SLICES_AT_ONCE], last[i:i + SLICES_AT_ONCE]
        part = values[a[0]:b[-1]].astype(np.uint64) + np.uint64(1)
        total = np.append(np.uint64(0), np.cumsum(part * _powers(base, len(part))[:-1], dtype=np.uint64))
        out[i:i + SLICES_AT_ONCE] = (total[b - a[0]] - total[a - a[0]]) * _powers(inverse, len(part))[a - a[0]]
    return B.mix(out)


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and one-past-last byte of every word, and the number of words before each document."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(ends), np.int64)
    word = ~B.SPACES[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    first[inner] = word[inner]  # a document's first word is its own, even without a space before it
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def _levels(length: int) -> list[int]:
    """Window lengths, each at most twice the one before, up to the final one."""
    out = [length]
    while out[0] > 12:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _windows(table: pa.Table, levels: list[int], level: int):
    """Keys of one level for every passage start, and which starts have a whole passage before their document ends."""
    data, ends = B.bytes_of(table["text"])
    first, last, cuts = words_of(data, ends)
    length, size = levels[-1], levels[level]
    n = max(0, len(first) - length + 1)
    final = level == len(levels) - 1
    hashes = []
    for base in _BASES if final else _BASES[:1]:
        w = _sums(data, first, last, base)
        at = np.arange(max(0, len(w) - size + 1))
        hashes.append(_sums(w, at, at + size, base))
    keys = np.stack(hashes, axis=1) if final else B.sliding_min(hashes[0], length - size + 1) if n else np.zeros(0, np.uint64)
    inside = B.whole_windows(cuts, length, n)
    return keys[:n], inside, hashes[0], (data, ends, first, last, cuts)


def _survivors(table: pa.Table, found: pa.Table, levels: list[int], level: int):
    """Passage starts whose window of this level occurs elsewhere."""
    keys, inside, _, words = _windows(table, levels, level)
    parts = 2 if level == len(levels) - 1 else 1
    alive = np.zeros(len(keys), bool)
    if parts == 1:
        first, last = B.runs(keys, inside)
        hit = B.look_up(keys[first], *B.found_keys(found)) > 1
        step = np.zeros(len(keys) + 1, np.int8)
        step[first[hit]] += 1
        np.subtract.at(step, last[hit], 1)
        alive = np.cumsum(step[:-1]) > 0
    else:
        at = np.flatnonzero(inside)
        alive[at] = B.look_up(keys[at], *B.found_keys(found, 2)) > 1
    return alive, words


def _level_keys(table: pa.Table, alive: np.ndarray | None, levels: list[int], level: int) -> np.ndarray:
    keys, inside, hashes, _ = _windows(table, levels, level)
    if alive is not None:
        inside &= alive
    if level == len(levels) - 1:
        return keys[inside]
    first, last = B.runs(keys, inside)
    if not len(first):
        return keys[first]
    # Passages with the same window lie side by side and count once, unless the window itself
    # comes twice among them, as in text that repeats after a few words.
    sizes = last - first + levels[-1] - levels[level]
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])
    times = np.add.reduceat(hashes[at] == np.repeat(keys[first], sizes), offsets[:-1], dtype=np.int64)
    return np.repeat(keys[first], np.minimum(times, 2))


def remove_repeated_passages(docs: DataFrame, min_words: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every word covered by a window of ``min_words`` words that also starts anywhere else.

    Words are runs of characters other than ASCII white space. Windows lie in one document
    and are judged on the input texts; a repeat inside the same document counts, and every
    copy is cut, the first included. Returns one row per input row: doc_id, n_words,
    n_removed, kept_sha256 and the kept words joined by one space. A null text has no
    words; rows with repeated ids are separate documents; an empty table gives none.
    """
    total = B.text_bytes(docs, text_col)
    buckets = B.power_of_two(total / (32 << 20))
    parts = B.in_blocks(docs, total, id_col, text_col)
    levels = _levels(min_words)

    def start(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return B.key_rows(key[0].as_py(), _level_keys(table, None, levels, 0), buckets)

    def extend(level: int):
        def run(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
            table = B.ordered(table)
            alive, _ = _survivors(table, found, levels, level - 1)
            return B.key_rows(key[0].as_py(), _level_keys(table, alive, levels, level), buckets)

        return run

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table = B.ordered(table)
        alive, (data, ends, first, last, cuts) = _survivors(table, found, levels, len(levels) - 1)
        marks = np.zeros(len(first), bool)
        marks[:len(alive)] = alive
        removed = B.covered(marks, min_words)
        gone, _ = B.spans_per_doc(removed, cuts)
        raw, kept = data.tobytes(), []
        for i, (a, b, n) in enumerate(zip(cuts.tolist(), cuts[1:].tolist(), gone.tolist())):
            if not n:
                kept.append(b" ".join(raw[ends[i]:ends[i + 1]].split()))
            else:
                at = np.flatnonzero(~removed[a:b]) + a
                kept.append(b" ".join([raw[x:y] for x, y in zip(first[at].tolist(), last[at].tolist())]))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(cuts), "n_removed": gone,
                         "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    keyed = parts.groupBy("block").applyInArrow(start, B.KEYS_SCHEMA)
    for level in range(1, len(levels)):
        found = B.repeated_keys(keyed, 1)
        keyed = parts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(extend(level), B.KEYS_SCHEMA)
    found = B.repeated_keys(keyed, 2)
    return parts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, RESULT_SCHEMA)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words cut because their passage occurs elsewhere, digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).drop("kept")
