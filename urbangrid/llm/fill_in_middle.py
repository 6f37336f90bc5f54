"""Fill-in-the-middle examples: a text cut in three, with the middle part moved to the end.

Method: an indexable skip list. Its lowest lane has a node for each unit of the text (a run of
letters, or any other character); each lane above it keeps every sixteenth node. A node carries
the number of units and of code points up to the next node of its lane. Descending from the
highest lane by summed units reaches the unit at a given rank, and the code points summed on
the way are the place where the text is cut.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm.bpe import text_groups

#: Nodes of a lane for each node of the lane above it.
FAN = 16

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_starts(text: str) -> np.ndarray:
    """Code-point places where the units begin: runs of A-Z and a-z, and every other character by itself."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((points | 32) - np.uint32(97)) < 26
    letter[1:] &= letter[:-1].copy()  # now: letters that continue a run
    letter[:1] = False
    return np.flatnonzero(~letter)


def express_lanes(starts: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lanes of a skip list over units, lowest first: for each node, units and code points up to the next one."""
    lanes = [(np.ones(len(starts), np.int64), np.diff(starts, append=length))]
    while len(lanes[-1][0]) > FAN:
        raised = np.arange(0, len(lanes[-1][0]), FAN)
        lanes.append(tuple(np.add.reduceat(widths, raised) for widths in lanes[-1]))
    return lanes


def place_of(lanes: list[tuple[np.ndarray, np.ndarray]], rank: int) -> int:
    """The code-point place after the first ``rank`` units."""
    node = passed = place = 0
    for units, points in reversed(lanes):
        node *= FAN
        while node < len(units) and passed + units[node] <= rank:
            passed += int(units[node])
            place += int(points[node])
            node += 1
    return place


def rearrange(text: str, draws: tuple[int, int, int, int], percent: int, suffix_first_percent: int) -> tuple:
    """Units, form, code points of prefix and middle, and the rearranged text; the four draws decide where and how."""
    starts = unit_starts(text)
    n = len(starts)
    if not n or draws[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    lanes = express_lanes(starts, len(text))
    first, second = (place_of(lanes, rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``percent`` of the texts are cut at two random units; of those, ``suffix_first_percent`` begin
    with the suffix (form spm), the others with the prefix (psm). The rest, empty and null texts
    and texts that hold one of the marks already stay as they are (plain, without lengths). Cuts
    follow from the seed and the id alone, so every run gives the same; rows that share an id
    draw the same numbers, and a null id counts as the word null. Other columns are left out.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for group in text_groups([t or "" for t in batch.column(1).to_pylist()]):
                rows = []
                for text, doc_id in zip(group, ids):
                    digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).digest()
                    draws = tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
                    rows.append((doc_id, *rearrange(text, draws, percent, suffix_first_percent)))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))], names=names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text before it was rearranged, from the output and its form."""
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(output))


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
