"""Streaming request jobs: ingest, cell assignment, hourly counts, late arrivals, enrichment,
anonymised feed and current state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbangrid.operators import privacy
from urbangrid.operators import requests as rq
from urbangrid.operators.wind import hourly_join
from urbangrid.plans.cells import assign_cells, locate_in_cells, unjoined_flag
from urbangrid.plans.hexlayer import resolution_cells
from urbangrid.plans.privacy import station_bucket_wind
from urbangrid.plans.requests import read_current_state, upsert_state
from urbangrid.plans.wind import DEFAULT_STATION, station_wind_series
from urbangrid.functions.timeparts import floor_hours
from urbangrid.schemas import REQUEST_COLUMNS, REQUESTS
from urbangrid.session import scratch_path
from urbangrid.sources import tables

# Rows per block of the stored-order scan that finds the running maximum.
ORDER_BLOCK_ROWS = 1 << 20
# A row is late when it is this many hours behind the latest creation seen before it.
LATE_HOURS = 24


def request_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Request files as a stream with the declared schema and each row's stored position."""
    return (spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
            .select(*REQUEST_COLUMNS, F.col("_metadata.file_path").alias("_src_file"),
                    F.col("_metadata.row_index").alias("_src_row")))


def table_stream_path(data_dir: str, name: str = "service_requests") -> str:
    """A glob naming one table file of a data folder, usable as a streaming file source."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def run_stream(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
               output_mode: str = "append") -> None:
    """Process everything available in checkpointed micro-batches, then stop."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(root).drop("batch")


def ingest_stream(spark: SparkSession, path: str, out_root: str, quarantine_root: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rq.valid_rows(batch), out_root, batch_id)
        write_batch(rq.invalid_rows(batch).drop("_src_file", "_src_row"), quarantine_root, batch_id)

    run_stream(request_stream(spark, path), checkpoint, handle)


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-ingest")
    ingest_stream(spark, table_stream_path(data_dir), f"{root}/valid", f"{root}/quarantine", f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/valid", REQUESTS)


def stream_assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-cells")
    cells = resolution_cells(tables.hex_features(spark, data_dir), 8)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*REQUEST_COLUMNS)
        write_batch(assign_cells(rows, cells), f"{root}/indexed", batch_id)
        found = locate_in_cells(rows.select("notification_number", "latitude", "longitude"), cells, "__f")
        write_batch(found.where(unjoined_flag(found, "__f")).drop("__f"), f"{root}/quarantine", batch_id)

    run_stream(request_stream(spark, table_stream_path(data_dir)), f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/indexed")


def stream_hourly_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateful count per (cell, creation hour) with no watermark: late rows always count."""
    root = scratch_path(spark, "stream-hourly")
    cells = resolution_cells(tables.hex_features(spark, data_dir), 8)
    stream = request_stream(spark, table_stream_path(data_dir)).select(*REQUEST_COLUMNS)
    counts = (assign_cells(stream, cells)
              .groupBy("h3_level8_index", floor_hours("creation_timestamp", 1).alias("window_start"))
              .agg(F.count("*").alias("requests")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), f"{root}/updates", batch_id)

    run_stream(counts, f"{root}/_checkpoint", handle, output_mode="update")
    updates = read_batches(spark, f"{root}/updates")
    latest = F.max_by(F.col("requests"), F.col("_batch"))
    return updates.groupBy("h3_level8_index", "window_start").agg(latest.alias("requests"))


def running_max_before(df: DataFrame, value: str, order: list[str], carry=None,
                       block_rows: int = ORDER_BLOCK_ROWS) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` over rows earlier in ``order`` (last key a row index).

    A blocked scan: rows are grouped into blocks of ``block_rows`` consecutive positions,
    each block's maximum is prefix-scanned over the (few) block rows, and the in-block
    running maximum is a window over one block. No window ever spans the whole table.
    ``carry`` is the maximum of everything before ``df`` (e.g. earlier batches).
    """
    *outer, pos = order
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    df = df.withColumn("__blk", blk)
    keys = outer + ["__blk"]
    blocks = df.groupBy(*keys).agg(F.max(value).alias("__bmax"))
    w_blocks = Window.orderBy(*[F.col(k) for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__prior", F.max("__bmax").over(w_blocks)).drop("__bmax")
    w_in = Window.partitionBy(*keys).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, -1)
    df = df.join(blocks, keys, "left").withColumn("__in", F.max(value).over(w_in))
    parts = [F.col("__prior"), F.col("__in")]
    if carry is not None:
        parts.append(carry)
    best = F.greatest(*parts)
    return df.withColumn("max_before", best).drop("__blk", "__prior", "__in")


def stream_late_arrivals(spark: SparkSession, data_dir: str, hours: int = LATE_HOURS) -> DataFrame:
    """Rows more than ``hours`` behind the latest creation time of every row stored before them.

    Batches keep the stored position of each row, and lateness is worked out from it on
    reading, so the result does not depend on the order in which files arrive.
    """
    root = scratch_path(spark, "stream-late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("notification_number", "creation_timestamp", "_src_file", "_src_row"), f"{root}/rows", batch_id)

    run_stream(request_stream(spark, table_stream_path(data_dir)), f"{root}/_checkpoint", handle)
    rows = running_max_before(read_batches(spark, f"{root}/rows"), "creation_timestamp", ["_src_file", "_src_row"])
    lag = F.unix_seconds(F.col("max_before")) - F.unix_seconds(F.col("creation_timestamp"))
    return rows.where(lag > hours * 3600).select("notification_number", "creation_timestamp",
                                                 lag.cast("long").alias("lag_seconds"))


def stream_wind_enrichment(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    root = scratch_path(spark, "stream-wind")
    series = station_wind_series(spark, data_dir, station)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("notification_number", "creation_timestamp", "latitude", "longitude")
        out = hourly_join(rows, series).select("notification_number", "creation_timestamp", "creation_hour",
                                               "latitude", "longitude", "wind_dir_deg", "wind_speed_m_sec")
        write_batch(out, f"{root}/enriched", batch_id)

    run_stream(request_stream(spark, table_stream_path(data_dir)), f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/enriched")


def stream_anonymised_feed(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    root = scratch_path(spark, "stream-anon")
    wind6 = station_bucket_wind(spark, data_dir, station)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(privacy.anonymise(batch.select(*REQUEST_COLUMNS), wind6), f"{root}/feed", batch_id)

    run_stream(request_stream(spark, table_stream_path(data_dir)), f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/feed")


def stream_latest_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-state")
    target = f"{root}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_state(spark, batch, target, batch_id)

    run_stream(request_stream(spark, table_stream_path(data_dir)), f"{root}/_checkpoint", handle)
    return read_current_state(spark, target).select(*REQUEST_COLUMNS)
