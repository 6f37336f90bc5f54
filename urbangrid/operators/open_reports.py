"""Open reports of the same kind around each new one, counted without listing pairs of reports.

Reports are dealt out by squares of the map; one near an edge goes to the squares beyond it too.
A square with very many reports is divided further into spans of time, and a report goes to every
span in which it is open. Inside a square, each new report looks up the positions around it: the
sorted times of a position tell how many of its reports are open, and the earliest one still open
is the earliest of all that are completed later. So a report is stored about one and a half times,
however many positions lie around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbangrid.operators.sizing import broadcast_counted
from urbangrid.session import ensure_local_checkpoint_dir, scratch_path

_NEVER = 2 ** 62  # microseconds; after every completion

# Side of a square in radii.
SIDE = 8
# Reports that one task compares, and pairs of a report and a position that it holds at once.
REPORTS_PER_TASK = 200_000
PAIRS_AT_ONCE = 1 << 21

_SQUARE = ["kind", "gx", "gy"]


def _codes(*columns: np.ndarray) -> np.ndarray:
    """The same number for rows that are equal in all columns."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _count_in_squares(radius: float):
    """Answers for the reports of whole squares and spans that have ``asks`` set."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, y, opened, completed, gx, gy, span = (table[c].to_numpy() for c in ("x", "y", "opened", "completed", "gx", "gy", "span"))
        kind = pc.dictionary_encode(table["kind"]).combine_chunks().indices.to_numpy()
        # Cells as wide as the radius, numbered within each square so that neighbours above each other follow.
        cell = _codes(kind, gx, gy, span) * 256 + (np.floor(x / radius).astype(np.int64) - SIDE * gx + 3) * 16 + (
            np.floor(y / radius).astype(np.int64) - SIDE * gy + 3)
        by_opening = pc.sort_indices(table, [("opened", "ascending"), ("id", "ascending")], null_placement="at_start").to_numpy()
        rank = np.empty(len(x), np.int64)
        rank[by_opening] = np.arange(len(x))

        counts = np.flatnonzero(completed > opened)
        counts = counts[np.lexsort([y[counts], x[counts], cell[counts]])]
        new = np.ones(len(counts), bool)
        new[1:] = (cell[counts][1:] != cell[counts][:-1]) | (x[counts][1:] != x[counts][:-1]) | (y[counts][1:] != y[counts][:-1])
        place, head = np.cumsum(new) - 1, counts[new]
        px, py, pcell = x[head], y[head], cell[head]

        asks = np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False))
        asks = asks[np.argsort(cell[asks], kind="stable")]
        moments = np.unique(opened[asks])
        moment = np.searchsorted(moments, opened[asks])
        size = len(moments) + 1
        opening = np.sort(place * size + np.searchsorted(moments, opened[counts], "right"))
        closing = place * size + np.searchsorted(moments, completed[counts], "left")
        order = np.argsort(closing, kind="stable")
        closing = closing[order]
        later = place[order] * len(x) + rank[counts[order]]  # places stay apart in the running minimum
        later = np.minimum.accumulate(later[::-1])[::-1] % max(len(x), 1)

        found, first = np.zeros(len(asks), np.int64), np.full(len(asks), len(x))
        for column in (-16, 0, 16):
            low = np.searchsorted(pcell, cell[asks] + column - 1, "left")
            n = np.searchsorted(pcell, cell[asks] + column + 1, "right") - low
            ends = np.cumsum(n)
            a = 0
            while a < len(asks):
                done = ends[a - 1] if a else 0
                b = max(a + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                ask = np.repeat(np.arange(a, b), n[a:b])
                near = np.arange(len(ask)) - np.repeat(ends[a:b] - n[a:b] - done, n[a:b]) + np.repeat(low[a:b], n[a:b])
                dx, dy = px[near] - x[asks[ask]], py[near] - y[asks[ask]]
                within = dx * dx + dy * dy <= radius * radius
                ask, near = ask[within], near[within]
                at = near * size + moment[ask]
                closed = np.searchsorted(closing, at, "right")
                still = np.searchsorted(opening, at, "right") - closed
                some = still > 0
                np.add.at(found, ask[some], still[some])
                np.minimum.at(first, ask[some], later[closed[some]])
                a = b
        ids = table["id"]
        earliest = pa.array(by_opening[np.minimum(first, len(x) - 1)], mask=first == len(x))
        return pa.table({"id": ids.take(pa.array(asks)), "open_reports": found, "first_report": ids.take(earliest)})

    return run


def count_open_reports(reports: DataFrame, radius: float, most: int = 20_000) -> DataFrame:
    """``id``, ``open_reports`` and ``first_report`` (the earliest of them, ties to the smallest id) of every report.

    ``reports`` has the columns id, kind, x, y, opened and completed. An open report of another
    was opened before it, is of its kind and at most ``radius`` away, and was not completed when
    the other was opened. Reports without a kind, a position or an opening time have none and are
    none. Repeated ids keep their rows. Squares with more than ``most`` reports are divided by time.
    """
    spark = reports.sparkSession
    ensure_local_checkpoint_dir(spark)
    reports.select("id", "kind", F.nanvl("x", F.lit(None)).alias("x"), F.nanvl("y", F.lit(None)).alias("y"),
                   F.unix_micros("opened").alias("opened"),
                   F.coalesce(F.unix_micros("completed"), F.lit(_NEVER)).alias("completed")).write.parquet(path := scratch_path(spark, "reports"))
    rows = spark.read.schema("id {0}, kind {1}, x double, y double, opened long, completed long".format(
        *(reports.schema[c].dataType.simpleString() for c in ("id", "kind")))).parquet(path)
    usable = F.col("kind").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("opened").isNotNull()
    placed = rows.where(usable)

    square = lambda c: F.floor(c / F.lit(radius * SIDE))
    reach = F.lit(radius * 1.001)  # a little more, for rounding
    around = lambda c: F.explode(F.sequence(square(F.col(c) - reach), square(F.col(c) + reach)))
    spans = placed.groupBy("kind", square(F.col("x")).alias("gx"), square(F.col("y")).alias("gy")).agg(
        F.count("*").alias("n"), F.min("opened").alias("start"), F.max("opened").alias("end")).where(F.col("n") > most)
    spans = spans.select(*_SQUARE, F.ceil(F.col("n") / most).alias("spans"), "start", (F.col("end") - F.col("start") + 1).alias("length"))
    span = lambda t: F.coalesce(F.greatest(F.lit(0), F.least(F.col("spans") - 1, F.floor((t - F.col("start")) / F.col("length") * F.col("spans")))), F.lit(0))
    sent = placed.withColumn("gx", around("x")).withColumn("gy", around("y")).join(broadcast_counted(spans), _SQUARE, "left")
    sent = sent.withColumn("own", span(F.col("opened"))).withColumn(
        "span", F.explode(F.sequence("own", span(F.greatest("opened", "completed")))))
    asks = (F.col("gx") == square(F.col("x"))) & (F.col("gy") == square(F.col("y"))) & (F.col("span") == F.col("own"))
    sent = sent.select("id", *_SQUARE, "span", "x", "y", "opened", "completed", asks.alias("asks")).where("asks or completed > opened")
    tasks = placed.count() // REPORTS_PER_TASK + 1
    kind_of_id = rows.schema["id"].dataType.simpleString()
    found = sent.groupBy(F.pmod(F.xxhash64(*_SQUARE, "span"), F.lit(tasks))).applyInArrow(
        _count_in_squares(radius), f"id {kind_of_id}, open_reports long, first_report {kind_of_id}")
    return found.unionByName(rows.where(~usable).select(
        "id", F.lit(0).cast("long").alias("open_reports"), F.lit(None).cast(kind_of_id).alias("first_report")))
