"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Method: meet-in-the-middle ball hashing. Two fingerprints that differ in at most 2r bits
have a value in common that differs from each in at most r bits. So every fingerprint
stands for all values within r bits, and those that share a value are linked.

The values are dealt out by their leading bits. A fingerprint is sent once to each bucket
that its ball reaches, and the bucket's task writes out the part of the ball that lies in
it; with r = 2 that replaces 2081 shuffled rows by a few dozen. Fingerprints with a common
value are linked to the smallest of them, which joins all of them without listing pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm.components import connected_components
from urbangrid.operators.sizing import broadcast_counted
from urbangrid.session import ensure_local_checkpoint_dir

#: Values that one task writes out at a time.
VALUES_AT_ONCE = 4_000_000

_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each document's hashes: the value whose bits are set in over half of them; 0 without hashes."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    sizes = sizes[full]
    starts = np.append(0, np.cumsum(sizes)[:-1])
    # Counts are kept in the eight bytes of a word, so at most 255 hashes are added at a time.
    groups = (sizes + 254) // 255
    first = np.append(0, np.cumsum(groups)[:-1])
    cuts = np.repeat(starts, groups) + 255 * (np.arange(groups.sum()) - np.repeat(first, groups))
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[full] |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (64 bits as long) of every document.

    Letters A-Z are lower-cased; words are runs of characters other than ASCII white space.
    A text with fewer words than a shingle is one shingle; one without words, or null, is 0.
    """

    def run(batches):
        for batch in batches:
            hashes, sizes = [], []
            for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                words = text.lower().split() if text else []
                shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if 0 < len(words) < shingle_words:
                    shingles = [b" ".join(words)]
                h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
                hashes.append(h)
                sizes.append(len(h))
            fp = _majority_bits(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.array(sizes, np.int64))
            yield pa.record_batch([batch.column(0), pa.array(fp.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, fp long")


@lru_cache(32)
def _flips(bits: int, most: int) -> np.ndarray:
    """All values of so many bits with at most `most` bits set."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def _meeting(fp: np.ndarray, left: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pairs (smallest, other) of places in fp whose balls share a value; left: bits each may still flip."""
    sizes = np.cumsum([comb(bits, k) for k in range(int(left.max(initial=0)) + 1)])
    if len(fp) < 2:
        return []
    if bits and sizes[left].sum() > VALUES_AT_ONCE:
        out, top = [], (fp >> np.uint64(bits - 1)) & np.uint64(1)
        for bit in (0, 1):  # the values with this leading bit; those that have to flip it can flip one less
            rest = left - (top != bit)
            at = np.flatnonzero(rest >= 0)
            out += [at[pairs] for pairs in _meeting(fp[at], rest[at], bits - 1)]
        return out
    low = fp & np.uint64((1 << bits) - 1)
    values, owners = [], []
    for k in range(len(sizes)):
        at = np.flatnonzero(left == k)
        flips = _flips(bits, k)
        values.append((low[at][:, None] ^ flips).ravel())
        owners.append(np.repeat(at, len(flips)))
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(values)
    values = values[order]
    same = values[1:] == values[:-1]
    shared = np.append(same, False) | np.append(False, same)
    values, owners = values[shared], owners[order][shared]
    if not len(values):
        return []
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    least = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(owners))))
    pairs = np.unique(least * len(fp) + owners)
    pairs = np.stack([pairs // len(fp), pairs % len(fp)], axis=1)
    return [pairs[pairs[:, 0] != pairs[:, 1]]]


def fingerprint_links(distinct: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (``fp``, each once) within the distance, directly or over others."""
    radius = max_distance // 2
    ball = len(_flips(64, radius))
    top = min(20, max(0, int(np.ceil(np.log2(max(1, count * ball / VALUES_AT_ONCE))))))
    low = 64 - top
    masks = [int(m) for m in _flips(top, radius)]
    sent = distinct.select("fp", F.explode(F.array(*(F.lit(m) for m in masks))).alias("mask"))
    sent = sent.select("fp", F.bit_count("mask").alias("used"), (
        F.shiftrightunsigned("fp", low).bitwiseXOR(F.col("mask")) if top else F.lit(0)).cast("int").alias("bucket"))

    def link(table: pa.Table) -> pa.Table:
        fp = np.sort(table["fp"].to_numpy().view(np.uint64))
        bucket = table["bucket"][0].as_py()
        prefix = (fp >> np.uint64(low)) if top else np.zeros(len(fp), np.uint64)
        left = radius - np.bitwise_count(prefix ^ np.uint64(bucket)).astype(np.int64)
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *_meeting(fp, left, low)])
        a, b = fp[pairs[:, 0]], fp[pairs[:, 1]]
        near = np.bitwise_count(a ^ b) <= max_distance
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return sent.groupBy("bucket").applyInArrow(link, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits (an
    even number); the component is the smallest id reachable over any number of links. Copies
    share a fingerprint, which takes part once. Texts that are null or without words share
    fingerprint 0. Null ids keep their row, and a group of null ids alone has a null component.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is each fingerprint's radius")
    ensure_local_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(fingerprint_links(distinct.select("fp"), distinct.count(), max_distance))
    members = distinct.join(linked, distinct.fp == linked.node).select("fp", "first_id", "component")
    # One row for each component; as long as they fit, they are sent to the members, so a large component meets in no task.
    least = broadcast_counted(members.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint(), 40)
    grouped = members.join(least, "component").select("fp", "component_id")
    named = distinct.join(grouped, "fp", "left").select("fp", F.when(F.col("component_id").isNull(), F.col("first_id")).otherwise(
        F.col("component_id")).alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, up to 4 differing bits."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 4)
