"""Remove passages of a minimum byte length that an earlier document already holds.

Method: breadth-first backward extension on a Burrows-Wheeler transform. Sorting the suffixes
leaves intervals of suffixes with a common prefix. Every interval is extended by one character
to the left, which splits it where the longer prefixes differ. The extension stops at the
minimum length, and the intervals left are the groups of equal strings of that length.

One transform of a whole corpus would be one huge index, so the strings are dealt out:

1. Every string of ``min_length`` bytes contains a smallest hash among its short grams;
   consecutive strings with the same smallest gram form one snippet. Equal strings have
   the same smallest gram, so they meet in the same bucket.
2. Grams that occur only once cannot belong to a repeated string and are dropped.
3. Each bucket builds the transform of its distinct snippets and finds the equal strings
   and the smallest document that holds each.
4. The answers return to the blocks of documents, which cut the bytes.

A gram that is very common (a line in a third of all documents) has its snippets cut into
single strings, spread over all buckets by their own hash. Copies inside a block are sent
once. Nothing is capped or sampled, and equality is decided on the bytes themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from urbangrid.llm import blocks as B

GRAM = 16
#: Snippets of a gram that occurs more often than this are spread string by string, at least in a small corpus.
COMMON = 4096
BUCKET_BYTES = 2 << 20
STARTS_AT_ONCE = 1 << 17

SNIPPETS_SCHEMA = ("bucket int, block int, first_ids binary, lengths binary, snippets binary, "
                   "n_places long, places binary")
ANSWERS_SCHEMA = "block int, windows binary, marks binary, n_places long, places binary"
RESULT_SCHEMA = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                 "kept binary")

PLACE = np.dtype([("snippet", "<i4"), ("start", "<i8"), ("first", "?")])


def common_from(total_bytes: int) -> int:
    """How often a gram may occur before its snippets are spread string by string.

    Spreading multiplies the text to compare, so the limit rises with the corpus: else an ever larger
    share of all grams would be spread. At its highest, one gram adds about 5 MB to a bucket.
    """
    return max(min(total_bytes >> 17, 65536), COMMON)


def bucket_bytes(total_bytes: int) -> int:
    """Text for one bucket: twice as much in a large corpus, where each block meets thousands of buckets."""
    return BUCKET_BYTES * (2 if total_bytes > 2 << 30 else 1)


def _gram_runs(data: np.ndarray, ends: np.ndarray, length: int):
    """Runs of string starts that share their smallest gram: key, first start, one past the last."""
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    smallest = np.empty(n, np.uint64)
    for a in range(0, n, STARTS_AT_ONCE):  # small steps stay in the processor's cache
        part = data[a:a + STARTS_AT_ONCE + length - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,)).copy()
        h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
        h += words[8:]
        smallest[a:a + STARTS_AT_ONCE] = B.sliding_min(B.mix(h), length - GRAM + 1)
    # Strings never cross documents, so neither do the runs.
    first, last = B.runs(smallest, B.whole_windows(ends, length, n))
    return smallest[first], first, last


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a text, and where each group of suffixes with the same first `length` bytes begins.

    The text is read as a circle, so it has as many suffixes as bytes.
    """
    n = len(text)
    # Suffix order by the first 8 bytes; then the compared length doubles until it covers `length`,
    # and each time only suffixes that still equal a neighbour are sorted again within their group.
    key = np.ndarray((n,), ">u8", np.append(text, text[:8]), 0, (1,)).astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    begins = np.append(True, key[1:] != key[:-1])
    reach, common = 8, 1
    while reach <= length:
        known, common = begins.copy(), reach
        first = np.flatnonzero(begins)
        rank = np.empty(n, np.uint64)
        rank[order] = np.repeat(first, np.diff(np.append(first, n)))
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True)))
        part = order[tied]
        key = (rank[part] << np.uint64(32)) | rank[(part + reach) % n]
        again = np.argsort(key)
        order[tied] = part[again]
        key = key[again]
        begins[tied] = np.append(True, key[1:] != key[:-1])[:len(tied)]
        reach *= 2
    before = text[order - 1]  # the transform: the byte before each suffix, cyclic
    by_byte = np.argsort(before, kind="stable")
    before = before[by_byte]
    # Sorting has found the groups of a shorter prefix already, so the extension begins there.
    begins = known if common > 1 else np.append(True, before[1:] != before[:-1])
    open_ = np.flatnonzero(~begins)
    here, left = by_byte[open_], by_byte[open_ - 1]
    for _ in range(common, length):
        group = np.cumsum(begins, dtype=np.int32)
        # A group extended by one byte to the left begins where that byte first occurs in it.
        split = group[here] != group[left]
        begins[open_[split]] = True
        open_, here, left = open_[~split], here[~split], left[~split]
    return order, np.flatnonzero(begins)


def _emit_grams(length: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data, ends = B.bytes_of(table["text"])
        keys, _, _ = _gram_runs(data, ends, length)
        return B.key_rows(key[0].as_py(), keys, buckets)

    return run


def _emit_snippets(length: int, buckets: int, common_over: int):
    """Distinct snippets with a repeated gram, each with the block's smallest document that holds it."""

    def run(key: tuple[pa.Scalar, ...], docs: pa.Table, found: pa.Table) -> pa.Table:
        docs = B.ordered(docs)
        ids = B.ids_of(docs)
        data, ends = B.bytes_of(docs["text"])
        keys, first, last = _gram_runs(data, ends, length)
        totals = B.look_up(keys, *B.found_keys(found))
        keep = totals > 1
        keys, first, last, totals = keys[keep], first[keep], last[keep], totals[keep]
        common = totals > common_over
        bucket = B.by_bucket(keys, buckets)
        if common.any():
            sizes = (last - first)[common]
            starts = np.repeat(first[common] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            own = np.zeros(len(starts), np.uint64)
            for i in range(0, length, 8):
                i = min(i, length - 8)
                own = B.mix(own * np.uint64(0x9E3779B97F4A7C15)
                            + np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))[starts + i])
            first = np.concatenate([first[~common], starts])
            last = np.concatenate([last[~common], starts + 1])
            bucket = np.concatenate([bucket[~common], B.by_bucket(own, buckets)])
        order = np.lexsort([first, bucket])
        first, last, bucket = first[order], last[order], bucket[order]
        owner = ids[np.searchsorted(ends, first, side="right") - 1]
        raw = data.tobytes()
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
        rows = []
        for a, b in zip(cuts, np.append(cuts[1:], len(bucket)).astype(int)):
            seen: dict[bytes, int] = {}
            texts = [raw[x:y] for x, y in zip(first[a:b].tolist(), (last[a:b] + length - 1).tolist())]
            places = np.empty(b - a, PLACE)
            places["snippet"] = [seen.setdefault(t, len(seen)) for t in texts]
            places["start"] = first[a:b]
            least = np.full(len(seen), np.iinfo(np.int64).max)
            np.minimum.at(least, places["snippet"], owner[a:b])
            places["first"] = owner[a:b] == least[places["snippet"]]
            rows.append({"bucket": int(bucket[a]), "block": key[0].as_py(), "first_ids": least.tobytes(),
                         "lengths": np.fromiter(map(len, seen), np.int64).tobytes(),
                         "snippets": pa.compress(b"".join(seen), "zstd", asbytes=True), "n_places": b - a,
                         "places": pa.compress(places.tobytes(), "zstd", asbytes=True)})
        return pa.Table.from_pylist(rows, pa.schema([
            ("bucket", pa.int32()), ("block", pa.int32()), ("first_ids", pa.binary()), ("lengths", pa.binary()),
            ("snippets", pa.binary()), ("n_places", pa.int64()), ("places", pa.binary())]))

    return run


def _mark_later(length: int):
    """For each snippet of each block: which of its strings a document before the block's first one holds."""

    def run(table: pa.Table) -> pa.Table:
        seen: dict[bytes, int] = {}
        which, ids = [], []
        for row in table.select(["first_ids", "lengths", "snippets"]).to_pylist():
            ends = np.cumsum(np.frombuffer(row["lengths"], np.int64)).tolist()
            s = pa.decompress(row["snippets"], ends[-1], "zstd", asbytes=True)
            which.append(np.fromiter((seen.setdefault(s[a:b], len(seen)) for a, b in zip([0, *ends], ends)), np.int64))
            ids.append(np.frombuffer(row["first_ids"], np.int64))
        all_ids, all_which = np.concatenate(ids), np.concatenate(which)
        least = np.full(len(seen), np.iinfo(np.int64).max)
        np.minimum.at(least, all_which, all_ids)
        text = np.frombuffer(b"".join(seen), np.uint8)
        sizes = np.fromiter(map(len, seen), np.int64)
        starts = np.append(0, np.cumsum(sizes)[:-1])
        order, groups = equal_strings(text, length)
        windows = sizes - length + 1
        holder = np.full(len(text), np.iinfo(np.int64).max)  # stays so where no whole string starts
        offsets = np.append(0, np.cumsum(windows))
        at = np.repeat(starts - offsets[:-1], windows) + np.arange(offsets[-1])
        holder[at] = np.repeat(least, windows)
        smallest = np.empty(len(text), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(holder[order], groups), np.diff(np.append(groups, len(text))))
        smallest = smallest[at]
        marks, counts = [], []
        for w, own in zip(which, ids):
            n = windows[w]
            total = np.append(0, np.cumsum(n))
            of = np.repeat(offsets[w] - total[:-1], n) + np.arange(total[-1])
            marks.append(np.packbits(smallest[of] < np.repeat(own, n)).tobytes())
            counts.append(n.tobytes())
        return pa.table({"block": table["block"], "windows": pa.array(counts, pa.binary()),
                         "marks": pa.array(marks, pa.binary()), "n_places": table["n_places"], "places": table["places"]})

    return run


def _cut(length: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = B.ordered(docs)
        data, ends = B.bytes_of(docs["text"])
        starts = np.zeros(len(data), bool)
        for row in answers.to_pylist():
            n = np.frombuffer(row["windows"], np.int64)
            marks = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=int(n.sum())).astype(bool)
            places = np.frombuffer(pa.decompress(row["places"], row["n_places"] * PLACE.itemsize, "zstd", asbytes=True), PLACE)
            size = n[places["snippet"]]
            total = np.append(0, np.cumsum(size))
            step = np.arange(total[-1]) - np.repeat(total[:-1], size)
            later = marks[np.repeat(np.append(0, np.cumsum(n)[:-1])[places["snippet"]], size) + step]
            starts[(np.repeat(places["start"], size) + step)[later | np.repeat(~places["first"], size)]] = True
        removed = B.covered(starts, length)
        gone, spans = B.spans_per_doc(removed, ends)
        kept = data[~removed].tobytes()
        cuts = (ends - np.append(0, np.cumsum(gone))).tolist()
        parts = [kept[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table({"doc_id": docs["doc_id"], "n_bytes": np.diff(ends), "n_removed": gone, "n_spans": spans,
                         "kept_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string()),
                         "kept": pa.array(parts, pa.binary())})

    return run


def remove_repeated_strings(docs: DataFrame, min_length: int = 50, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``min_length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input texts and never cross documents; repeats inside one
    document stay. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (maximal cut runs), kept_sha256 and the kept bytes (a cut may split a character).
    A null text is empty; a null id comes after all others; rows with the same id do not cut
    each other; an empty table gives an empty result. ``min_length`` is at least 24.
    """
    if min_length < GRAM + 8:
        raise ValueError(f"min_length must be at least {GRAM + 8}")
    total = B.text_bytes(docs, text_col)
    parts = B.in_blocks(docs, total, id_col, text_col)
    grams = parts.groupBy("block").applyInArrow(
        _emit_grams(min_length, B.power_of_two(total / (32 << 20))), B.KEYS_SCHEMA)
    found = B.repeated_keys(grams)
    snippets = parts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _emit_snippets(min_length, B.power_of_two(total / bucket_bytes(total)), common_from(total)), SNIPPETS_SCHEMA)
    answers = snippets.groupBy("bucket").applyInArrow(_mark_later(min_length), ANSWERS_SCHEMA)
    return parts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_cut(min_length), RESULT_SCHEMA)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes cut because an earlier document holds them, runs cut, digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs).drop("kept")
