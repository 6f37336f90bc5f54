"""CSV exports of service requests: gzipped files with a header and a leading row counter.

Every field is read as text with a declared all-string schema, both null tokens (NA and
empty) are nulled, then values are cast: Spark's own inference would turn ids with
leading zeros into numbers, and a quoted empty field is not null under ``nullValue``.
Gzipped files are not splittable (one task per file), so large exports should be landed
as Parquet once and read from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbangrid.schemas import REQUESTS

# Tokens that mean "no value" in the exports.
NULL_TOKENS = ("NA", "")
# Timestamp text of the exports, in UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
COUNTER_COLUMN = "_row_counter"


def _text_schema(with_counter: bool) -> T.StructType:
    fields = [T.StructField(COUNTER_COLUMN, T.StringType())] if with_counter else []
    fields += [T.StructField(f.name, T.StringType()) for f in REQUESTS.fields]
    return T.StructType(fields)


def _typed(c: str, dtype: T.DataType) -> Column:
    v = F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(F.concat(v, F.lit("Z")), F.lit(TIMESTAMP_FORMAT + "X")).alias(c)
    if isinstance(dtype, T.StringType):
        return v.alias(c)
    return v.try_cast(dtype).alias(c)


def read_requests_csv(spark: SparkSession, path: str, with_counter: bool = True) -> DataFrame:
    """Read CSV exports (plain or gzipped, a file or a folder) into the typed request schema."""
    raw = (spark.read.schema(_text_schema(with_counter))
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", None).option("emptyValue", "").option("mode", "PERMISSIVE")
           .csv(path))
    return raw.select(*[_typed(f.name, f.dataType) for f in REQUESTS.fields])


def write_requests_csv(df: DataFrame, path: str, null_token: str = "NA", with_counter: bool = True,
                       compression: str = "gzip", mode: str = "append", rows_per_file: int = 200_000) -> None:
    """Write requests as CSV exports: header, optional unnamed counter, chosen null token.

    No file gets more than ``rows_per_file`` rows, as one task has to read each gzipped file.
    """
    cols = []
    if with_counter:
        cols.append(F.monotonically_increasing_id().cast("string").alias(""))
    for f in REQUESTS.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), TIMESTAMP_FORMAT)
        cols.append(c.cast("string").alias(f.name))
    (df.select(*cols).write.mode(mode).option("header", True).option("nullValue", null_token)
     .option("quoteAll", True).option("escape", '"').option("emptyValue", "").option("compression", compression).option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
