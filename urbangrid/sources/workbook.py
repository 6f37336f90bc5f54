"""Ingest a folder of OpenDocument spreadsheets into raw rows: file, sheet, row number, cells.

Workbooks are listed by ``binaryFile`` and parsed inside executors, one file per task,
with the standard library's streaming XML parser. Repeated rows and repeated cells are
expanded, row numbers count empty rows, trailing empty cells are trimmed, and rows with
no text are skipped. A file that cannot be read gives one error row.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TABLE = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
_TEXT = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"

RAW_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _cell_text(cell: ET.Element) -> str:
    paras = []
    for p in cell.iter(f"{{{_TEXT}}}p"):
        parts = []

        def walk(el):
            if el.text:
                parts.append(el.text)
            for ch in el:
                if ch.tag == f"{{{_TEXT}}}s":
                    parts.append(" " * int(ch.get(f"{{{_TEXT}}}c", "1")))
                elif ch.tag == f"{{{_TEXT}}}tab":
                    parts.append("\t")
                else:
                    walk(ch)
                if ch.tail:
                    parts.append(ch.tail)

        walk(p)
        paras.append("".join(parts))
    return "\n".join(paras)


def parse_content(xml: bytes, workbook: str) -> Iterator[tuple]:
    """(workbook, sheet, row_number, cells) for every non-empty row of every sheet."""
    sheet = None
    row_no = 0
    for event, el in ET.iterparse(io.BytesIO(xml), events=("start", "end")):
        if event == "start" and el.tag == f"{{{_TABLE}}}table":
            sheet = el.get(f"{{{_TABLE}}}name")
            row_no = 0
        elif event == "end" and el.tag == f"{{{_TABLE}}}table-row":
            repeat = int(el.get(f"{{{_TABLE}}}number-rows-repeated", "1"))
            runs: list[tuple[str, int]] = []
            for c in el:
                if c.tag in (f"{{{_TABLE}}}table-cell", f"{{{_TABLE}}}covered-table-cell"):
                    runs.append((_cell_text(c), int(c.get(f"{{{_TABLE}}}number-columns-repeated", "1"))))
            # Trailing empty runs (often padding to the sheet's last column) are dropped
            # before expanding, so they never materialise.
            while runs and runs[-1][0] == "":
                runs.pop()
            cells = [txt for txt, n in runs for _ in range(n)]
            if cells:
                for k in range(repeat):
                    yield workbook, sheet, row_no + k + 1, list(cells)
            row_no += repeat
            el.clear()


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in RAW_ROWS.fields]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    xml = z.read("content.xml")
                rows.extend((*r, None) for r in parse_content(xml, name))
            except Exception as exc:  # report the file, keep the run going
                rows.append((name, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=cols)


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every *.ods workbook in ``folder`` (error rows for unreadable files)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ods").load(folder)
    return files.select("path", "content").mapInPandas(_parse_batches, RAW_ROWS)


def sheet_rows(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("error").isNull()).drop("error")


def failed_workbooks(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("error").isNotNull()).select(F.col("workbook").alias("file"), "error")
