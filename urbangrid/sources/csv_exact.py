"""Gzipped CSV exports from which every value comes back as it was.

Null is written as ``\\N``, and text that begins with a backslash gets one more in front, so
null, empty text and the text NA stay apart. Times are UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
_DAY = 86_400 * 10 ** 6
_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": NULL, "emptyValue": "", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        day = F.floor(F.unix_micros(c) / F.lit(_DAY))
        rest = F.unix_micros(c) - day * _DAY
        seconds = F.floor(rest / 10 ** 6)
        text = F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.format_string(
            " %02d:%02d:%02d.%06d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, rest % 10 ** 6))
        text = F.when(c.isNotNull(), text)
    else:
        text = c.cast("string")
    return F.coalesce(F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text), F.lit(NULL))


def _as_value(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    text = F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c)
    if isinstance(field.dataType, T.TimestampType):
        return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX").alias(field.name)
    return text.cast(field.dataType).alias(field.name)


def write_exports(df: DataFrame, path: str, counter: str, part: str) -> None:
    """Write one export for each value of ``part``; the first column of each holds ``counter`` and has no name."""
    columns = [_as_text(f).alias("" if f.name == counter else f.name) for f in df.schema.fields if f.name != part]
    df.select(*columns, part).write.partitionBy(part).options(**_OPTIONS, quoteAll=True, compression="gzip").csv(path)


def read_exports(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """Read all exports of a folder with the declared types, the counter first."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(part, T.IntegerType())])
    raw = spark.read.schema(text).options(**_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=True).csv(path)
    first, *others = (_as_value(f) for f in schema.fields)
    return raw.select(first, part, *others)
