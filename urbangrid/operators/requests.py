"""Request table hygiene: validation, exact-duplicate removal, current state per key, reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.functions.geo import coord_missing
from urbangrid.operators.sizing import broadcast_counted
from urbangrid.schemas import REQUEST_COLUMNS
from urbangrid.session import ensure_local_checkpoint_dir


def key_is_valid(col: str = "notification_number") -> Column:
    """Exactly 12 ASCII digits: no sign, no white space, leading zeros kept."""
    c = F.col(col)
    return c.isNotNull() & (F.length(c) == 12) & c.rlike(r"^[0-9]{12}\z")


def validation_reason(key: str = "notification_number", ts: str = "creation_timestamp") -> Column:
    """NULL for a valid row, else why it is quarantined."""
    return (F.when(F.col(key).isNull(), F.lit("missing notification_number"))
            .when(~key_is_valid(key), F.lit("notification_number is not 12 digits"))
            .when(F.col(ts).isNull(), F.lit("missing creation_timestamp")))


def nan_to_null(col: str) -> Column:
    return F.when(~F.isnan(F.col(col)), F.col(col)).alias(col)


def valid_rows(df: DataFrame) -> DataFrame:
    """Valid rows with all columns unchanged except NaN coordinates as NULL."""
    cols = [nan_to_null(c) if c in ("latitude", "longitude") else F.col(c) for c in REQUEST_COLUMNS]
    return df.where(validation_reason().isNull()).select(*cols)


def invalid_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", validation_reason()).where(F.col("reason").isNotNull())


def latest_per_key(df: DataFrame, key: str = "notification_number",
                   order: list[Column] | None = None) -> DataFrame:
    """One row per key: closed beats open, then the later completion, then the later stored row.

    ``df`` carries the stored order in the columns of ``order`` (ascending = earlier).
    Rows are dealt out by key first and then compared: whole rows are too wide to be held and
    sorted once more in the tasks that read the table, where few of them share a key.
    """
    order = order or []
    rank = F.struct(F.col("completion_timestamp").isNotNull().alias("closed"),
                    F.col("completion_timestamp").alias("done"), *[o for o in order])
    best = F.max_by(F.struct(*[F.col(c) for c in REQUEST_COLUMNS]), rank)
    return df.repartition(key).groupBy(key).agg(best.alias("__r")).select("__r.*")


def merge_latest(target: DataFrame, batch: DataFrame, order: list[str]) -> DataFrame:
    """Upsert: the current state after a new batch of versions; a replayed batch changes nothing."""
    cols = REQUEST_COLUMNS + order
    both = target.select(*cols).unionByName(batch.select(*cols))
    rank = F.struct(F.col("completion_timestamp").isNotNull().alias("closed"),
                    F.col("completion_timestamp").alias("done"), *[F.col(o) for o in order])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank)
    return both.repartition("notification_number").groupBy("notification_number").agg(best.alias("__r")).select("__r.*")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each full row once. Rows are dealt out by all columns first, so no task holds all rows of its part of the input."""
    return df.repartition(*df.columns).distinct()


def duplicate_report(df: DataFrame, key: str = "notification_number") -> DataFrame:
    """Keys on two or more rows: copies, distinct full-row versions, open and closed flags."""
    versions = df.groupBy(*REQUEST_COLUMNS).agg(F.count("*").alias("c"))
    g = versions.groupBy(key).agg(
        F.sum("c").alias("copies"), F.count("*").alias("distinct_versions"),
        F.max(F.col("completion_timestamp").isNull()).alias("has_open"),
        F.max(F.col("completion_timestamp").isNotNull()).alias("has_closed"))
    return g.where(F.col("copies") >= 2).select(key, F.col("copies").cast("long"), "distinct_versions",
                                                "has_open", "has_closed")


def quality_profile(df: DataFrame, group: str = "directorate") -> DataFrame:
    lat_m, lon_m = coord_missing("latitude"), coord_missing("longitude")
    sub = F.col("official_suburb")
    return df.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.count_if(~lat_m & ~lon_m).cast("long").alias("located"),
        F.count_if(lat_m & lon_m).cast("long").alias("unlocated"),
        F.count_if(lat_m != lon_m).cast("long").alias("half_located"),
        F.count_if(F.col("completion_timestamp").isNull()).cast("long").alias("open_requests"),
        F.count_if(F.col("completion_timestamp") < F.col("creation_timestamp")).cast("long").alias(
            "negative_durations"),
        F.count_if(sub.isNull() | sub.rlike(r"(?U)^\s*$")).cast("long").alias("null_suburb"))


def open_at(state: DataFrame, as_of: Column, group: str = "directorate") -> DataFrame:
    """Per group: requests open at ``as_of``, the oldest creation and the mean age in hours."""
    c, d = F.col("creation_timestamp"), F.col("completion_timestamp")
    is_open = (c < as_of) & (d.isNull() | (d > as_of))
    age_h = (F.unix_micros(as_of) - F.unix_micros(c)) / F.lit(3600.0 * 1e6)
    return state.where(is_open).groupBy(group).agg(
        F.count("*").alias("open_requests"), F.min(c).alias("oldest_open"), F.avg(age_h).alias("mean_age_hours"))


def daily_backlog(state: DataFrame, year: int, group: str = "directorate") -> DataFrame:
    """Per group and UTC day of the year: requests opened, closed, and open at the day's end.

    A request that was completed before it was created closes when it opens. Every group has
    a row for every day. Requests without a creation time are not counted.
    """
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    c, d = F.col("creation_timestamp"), F.col("completion_timestamp")
    day = lambda t: F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86400 * 10 ** 6)).cast("int"))
    times = F.array(F.struct(day(c).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(day(F.when(d.isNotNull(), F.greatest(c, d))).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    moves = state.where(c.isNotNull()).select(F.col(group).alias("_group"), F.inline(times)).where(F.col("at") <= last)
    per_day = moves.groupBy("_group", F.greatest("at", F.date_sub(first, 1)).alias("_day")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = state.select(group).distinct().select(group, F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day"))
    filled = days.join(per_day, days[group].eqNullSafe(per_day["_group"]) & (days["day"] == per_day["_day"]), "left")
    opened, closed = F.coalesce("opened", F.lit(0)).cast("long"), F.coalesce("closed", F.lit(0)).cast("long")
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(group, "day", opened.alias("opened"), closed.alias("closed"),
                         F.sum(opened - closed).over(so_far).alias("backlog")).where(F.col("day") >= first)


def export_changes(earlier: DataFrame, later: DataFrame, key: str = "notification_number") -> DataFrame:
    """Requests added, removed or changed between two exports that hold each number once.

    Returns the key, ``change`` and ``changed_columns`` (in table order, empty unless changed).
    Nulls equal nulls and NaN equals NaN; equal requests are left out. Most requests are equal in
    successive exports, so numbers are first matched with a digest of their rows, and only the
    rows of changed requests are compared column by column.
    """
    ensure_local_checkpoint_dir(earlier.sparkSession)
    columns = [c for c in REQUEST_COLUMNS if c != key]
    a = earlier.select(F.col(key).alias("_a"), F.struct(*row_digests(columns)).alias("old"))
    b = later.select(F.col(key).alias("_b"), F.struct(*row_digests(columns)).alias("new"))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    differ = a.join(b, F.col("_a").eqNullSafe(F.col("_b")), "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.when(added, F.col("_b")).otherwise(F.col("_a")).alias(key),
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change")).checkpoint()
    changed = broadcast_counted(differ.where(F.col("change") == "changed").select(F.col(key).alias("_key")).distinct(), row_bytes=100)
    old, new = (df.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left_semi").select(F.col(key).alias(name), F.struct(*columns).alias(side))
                for df, name, side in ((earlier, "_a", "old"), (later, "_b", "new")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    compared = old.join(new, F.col("_a").eqNullSafe(F.col("_b"))).select(
        F.col("_a").alias(key), F.lit("changed").alias("change"), differing.alias("changed_columns"))
    return differ.where(F.col("change") != "changed").withColumn("changed_columns", F.array().cast("array<string>")).unionByName(
        compared.where(F.size("changed_columns") > 0))


def shard_of(key: str = "notification_number", shards: int = 10) -> Column:
    """The key read as a decimal integer, modulo ``shards``; NULL when not all digits."""
    c = F.col(key)
    digits = c.rlike(r"^[0-9]+\z")
    if shards == 10:
        return F.when(digits, F.substring(c, -1, 1).cast("int"))
    return F.when(digits, F.pmod(c.cast("decimal(38,0)"), F.lit(shards)).cast("int"))


def row_digests(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, in which nulls count too."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))  # a hash skips nulls
    return [F.xxhash64(*columns, nulls).alias("first"), F.xxhash64(nulls, *columns).alias("second")]


def row_differences(actual: DataFrame, expected: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Whole-row, null-safe, multiset comparison of two tables over shared columns.

    Each distinct row is counted on both sides (nulls equal to nulls, NaN to NaN) and
    rows whose counts differ are reported with both counts and the side in excess, so
    neither extra copies nor missing copies go unnoticed. One aggregation per side and one
    full join on the row itself.
    """
    cols = columns or [c for c in actual.columns if c in expected.columns]
    a = actual.groupBy(*cols).agg(F.count("*").alias("actual_rows"))
    e = expected.groupBy(*cols).agg(F.count("*").alias("expected_rows"))
    e = e.select(*[F.col(c).alias(f"__e_{c}") for c in cols], "expected_rows")
    cond = None
    for c in cols:
        t = a[c].eqNullSafe(e[f"__e_{c}"])
        cond = t if cond is None else cond & t
    j = a.join(e, cond, "full")
    both = [F.when(F.col("actual_rows").isNotNull(), F.col(c)).otherwise(F.col(f"__e_{c}")).alias(c) for c in cols]
    n_a = F.coalesce(F.col("actual_rows"), F.lit(0))
    n_e = F.coalesce(F.col("expected_rows"), F.lit(0))
    side = F.when(n_a > n_e, F.lit("only_in_actual")).otherwise(F.lit("only_in_expected"))
    return j.where(n_a != n_e).select(*both, n_a.alias("actual_rows"), n_e.alias("expected_rows"), side.alias("side"))


def differing_rows(actual: DataFrame, expected: DataFrame, columns: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """:func:`row_differences` of two large stored tables that are nearly equal.

    Only digests of the rows are matched at first; then the rows whose digest is not found equally
    often on both sides are compared themselves. Both tables are read twice, but few whole rows are
    shuffled, wherever in the tables they lie. With ``ranges``, digests are looked up by their
    remainder, which keeps the list of differing ones short when very many rows differ.
    """
    ensure_local_checkpoint_dir(actual.sparkSession)
    cols = columns or [c for c in actual.columns if c in expected.columns]
    looked_up = lambda digest: F.pmod(digest, F.lit(ranges)) if ranges else digest
    one, other = (df.select(*row_digests(cols), F.lit(n).alias("n")) for df, n in ((actual, 1), (expected, -1)))
    differ = one.unionByName(other).groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    differ = broadcast_counted(differ.select(looked_up(F.col("first")).alias("__digest")).distinct().checkpoint(), row_bytes=60)
    kept = [df.select(*cols, looked_up(row_digests(cols)[0]).alias("__digest")).join(differ, "__digest", "left_semi").drop("__digest")
            for df in (actual, expected)]
    return row_differences(*kept, cols)
