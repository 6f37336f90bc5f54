"""Find benchmark items in documents, also with other numbers, names or units filled in.

Method: template canonicalisation. Numbers, names and units become typed placeholders, so a
question and its re-parameterised versions have the same template. Windows of template
words are joined by hash between documents and benchmark. An item counts as found when
most of its windows are there and the slots agree: one value of the item always stands for
the same value in the document. Each occurrence in a document is judged by itself, so a
verbatim copy is found beside a version with other values.

A capital that begins a sentence may be a name or not. Windows with one are therefore read
both ways, in documents and benchmark alike.

A window of placeholders alone, as in a list of numbers, looks like its neighbours. It only
matches at the same distance from the same word before it (for the first ones of an item, after
it), and most windows with a word of their own must be found too. An item without any such
word is compared by its values.

Documents are reduced before the join by a bitmap of fixed size that marks the hashes of
benchmark windows, so only rows with a likely partner are joined, however large either side is.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm import blocks as B
from urbangrid.llm.bpe import text_groups
from urbangrid.session import ensure_local_checkpoint_dir

#: Units of measure and money that templates treat alike.
UNITS = frozenset("km m cm mm mi miles feet inches kg g mg lb pounds l ml hours hour minutes seconds days years "
                  "km/h mph percent % dollars euros cents usd eur $ € £".split())

NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(%|\w{1,2})?")
EDGES = ".,;:!?\"'()[]{}«»“”"

#: Placeholders for a number, a unit and a name; real words have larger codes.
NUMBER_CODE, UNIT_CODE, NAME_CODE = 8, 12, 16
_ENDS, _CAPITAL = 1, 2

REMEMBERED_WORDS = 500_000
#: A slot's place in the text, whether it is a capital that begins a sentence, and its value.
SLOT = pa.struct([("place", pa.int32()), ("begins", pa.bool_()), ("value", pa.string())])
WINDOWS_SCHEMA = ("id long, place int, n_windows int, n_worded int, worded boolean, hash long, names_begin boolean, "
                  "slots array<struct<place:int,begins:boolean,value:string>>")

#: Stands for all places of a document together, which also finds an item that inserted text pulls apart.
ANYWHERE = -(1 << 31)


class _Codes(dict):
    """Code of each word: a hash or placeholder, with a bit for a sentence end and one for a capital."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        core = word.strip(EDGES)
        lower = core.lower()
        if NUMBER.fullmatch(core):
            code = NUMBER_CODE
        elif lower in UNITS:
            code = UNIT_CODE
        else:
            code = (xxhash.xxh64_intdigest(lower) | 32) & ~3
            code |= _CAPITAL if core[:1].isupper() else 0
        code |= _ENDS if word[-1] in ".!?:" else 0
        self[word] = code
        return code


def _template(words: list[str], ends: np.ndarray, codes: _Codes) -> tuple[np.ndarray, np.ndarray]:
    """Template codes of all words, where a capital inside a sentence is a name, and which capitals begin a sentence or text."""
    raw = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    begins = np.append(True, raw[:-1] & np.uint64(_ENDS) != 0)[:len(raw)]
    begins[ends[:-1][ends[:-1] < len(raw)]] = True
    out = raw & ~np.uint64(3)
    capital = raw & np.uint64(_CAPITAL) != 0
    out[capital & ~begins] = NAME_CODE
    return out, capital & begins


def _window_hashes(template: np.ndarray, ends: np.ndarray, size: int, short: list[int]) -> np.ndarray:
    """Hash of the window that starts at each word; the texts in ``short`` are one window each."""
    padded = np.append(template, np.zeros(size, np.uint64))
    h = np.zeros(len(template), np.uint64)
    for i in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(template)]
    for d in short:
        h[ends[d]] = xxhash.xxh64_intdigest(template[ends[d]:ends[d + 1]].tobytes())
    return B.mix(h)


def _tied(hashes: np.ndarray, at: np.ndarray, to: np.ndarray, template: np.ndarray) -> np.ndarray:
    """The hashes of the windows at ``at``, tied to the word at ``to`` and the distance to it."""
    distance = (to - at).astype(np.int64).view(np.uint64)
    return B.mix(hashes[at] + template[to] * np.uint64(0x9E3779B97F4A7C15) + distance * np.uint64(0xC2B2AE3D27D4EB4F))


def _readings(words: list[str], ends: np.ndarray, size: int, codes: _Codes, is_item: bool):
    """All hashes by which the windows of some texts are compared.

    Returns the windows with a word of their own, a mask of the slots, the capitals that begin a
    sentence, and a list of (places, hashes, whether those capitals are names).
    """
    n, counts = len(words), np.diff(ends)
    template, begins = _template(words, ends, codes)
    named = np.where(begins, np.uint64(NAME_CODE), template)
    short = np.flatnonzero((counts > 0) & (counts < size)).tolist()
    whole = B.whole_windows(ends, size, n)
    whole[ends[short]] = True
    doc = np.repeat(np.arange(len(counts)), counts)
    stop = np.minimum(np.arange(n) + size, ends[doc + 1])
    words_before = np.append(0, np.cumsum(named > NAME_CODE))
    worded = words_before[stop] > words_before[:-1]
    plain, other = (_window_hashes(t, ends, size, short) for t in (template, named))
    out = [(np.flatnonzero(whole & worded), plain, False), (np.flatnonzero(whole & worded & (other != plain)), other, True)]
    out = [(at, h[at], names) for at, h, names in out]
    bare = np.flatnonzero(whole & ~worded)
    if len(bare):
        real = np.flatnonzero(named > NAME_CODE)
        near = np.searchsorted(real, bare)
        before = np.where(near > 0, real[near - 1] if len(real) else -1, -1)
        after = np.where(near < len(real), np.append(real, n)[near], n)
        has_before, has_after = before >= ends[doc[bare]], after < ends[doc[bare] + 1]
        by_value = ~has_before & ~has_after if is_item else np.ones(len(bare), bool)
        if is_item:  # one way each
            has_after &= ~has_before
        for use, to in ((has_before, before), (has_after, after)):
            for h, names in ((plain, False), (other, True)):
                at = use & ((other[bare] != plain[bare]) | (not names))
                out.append((bare[at], _tied(h, bare[at], to[at], template), names))
        values = template.copy()
        slots = np.flatnonzero(named <= NAME_CODE)
        values[slots] = [xxhash.xxh64_intdigest(words[j].strip(EDGES).lower()) for j in slots.tolist()]
        at = bare[by_value]
        out.append((at, B.mix(_window_hashes(values, ends, size, short)[at]), False))
        if is_item:
            worded[at] = True
    return whole, worded, template <= NAME_CODE, begins, out


def template_windows(df: DataFrame, size: int, id_col: str, text_col: str, marks: np.ndarray | None = None) -> DataFrame:
    """Hashes and slot values of every window of template words; with marks, only those that the bitmap holds.

    Without marks the texts are benchmark items. A text with fewer words than a window is one
    window. A window with a capital that begins a sentence comes twice, the second time
    (``names_begin``) with that word as a name. ``worded`` windows have a word that is no slot.
    """
    packed = None if marks is None else np.packbits(marks)

    def run(batches):
        codes = _Codes()
        held = None if packed is None else np.unpackbits(packed).astype(bool)
        for batch in batches:
            first = 0
            for group in text_groups([t or "" for t in batch.column(1).to_pylist()]):
                ids = batch.column(0).slice(first, len(group))
                first += len(group)
                words: list[str] = []
                ends = [0]
                for text in group:
                    words += text.split()
                    ends.append(len(words))
                ends = np.array(ends)
                whole, worded, fixed_slots, begins, readings = _readings(words, ends, size, codes, marks is None)
                n_windows, n_worded = (np.diff(np.append(0, np.cumsum(m))[ends]).astype(np.int32) for m in (whole, whole & worded))
                for at, h, names_begin in readings:
                    if held is not None:
                        kept = held[h >> np.uint64(64 - int(len(held)).bit_length() + 1)]
                        at, h = at[kept], h[kept]
                    slot = fixed_slots | begins if names_begin else fixed_slots
                    doc = np.searchsorted(ends, at, side="right") - 1
                    slots = [[{"place": j - start, "begins": bool(begins[j]), "value": words[j].strip(EDGES)}
                              for j in range(a, min(a + size, e)) if slot[j]]
                             for a, start, e in zip(at.tolist(), ends[doc].tolist(), ends[doc + 1].tolist())]
                    yield pa.record_batch([
                        ids.take(pa.array(doc)), pa.array((at - ends[doc]).astype(np.int32)),
                        pa.array(n_windows[doc]), pa.array(n_worded[doc]), pa.array(worded[at]), pa.array(h.view(np.int64)),
                        pa.array(np.full(len(at), names_begin)), pa.array(slots, pa.list_(SLOT))],
                        names=["id", "place", "n_windows", "n_worded", "worded", "hash", "names_begin", "slots"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                     ).mapInArrow(run, WINDOWS_SCHEMA)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.8,
                         min_agreement: float = 0.8, filter_bits: int = 23, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns doc_id, item_id, share (of the item's windows found in the document) and
    agreement (of the slots whose value keeps one meaning; 1 without slots), both of the
    occurrence with the largest share. Both reach their minimum. Windows belong to one
    occurrence if document and item are the same number of words apart there, or one more or
    less. Null texts and ids take no part; repeated rows give one pair; empty tables give
    none. An item shorter than a window is found only as a whole document.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    items = template_windows(benchmark.where(F.col(item_col).isNotNull()), window, item_col, item_text_col).select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "n_windows", "n_worded", "worded", "hash",
        F.col("names_begin").alias("item_names_begin"), F.col("slots").alias("item_slots")).distinct()
    marks = np.zeros(1 << filter_bits, bool)
    for row in items.select(F.shiftrightunsigned("hash", 64 - filter_bits).alias("bit")).distinct().toLocalIterator():
        marks[row.bit] = True  # at most 2 ** filter_bits rows, read one partition at a time
    found = template_windows(docs.where(F.col(id_col).isNotNull()), window, id_col, text_col, marks).select(
        F.col("id").alias("doc_id"), "place", "hash", "names_begin", "slots")
    matched = found.join(items, "hash").select(
        "doc_id", "item_id", "item_place", "n_windows", "n_worded", "worded", (F.col("place") - F.col("item_place")).alias("apart"),
        (F.col("names_begin") | F.col("item_names_begin")).cast("int").alias("reading"),
        F.transform(F.arrays_zip("item_slots", "slots"), lambda s: F.struct(
            s.item_slots.place.alias("place"), s.item_slots.value.alias("a"), s.slots.value.alias("b"),
            (s.item_slots.begins | s.slots.begins).alias("begins"))).alias("slots")
    ).distinct().checkpoint()  # used twice below; the documents are read once
    # Reading 0 has only windows without names at the beginning of sentences, reading 1 has all.
    judged = matched.withColumn("reading", F.explode(F.sequence("reading", F.lit(1)))).withColumn(
        "apart", F.explode(F.array(F.col("apart") - 1, "apart", F.col("apart") + 1, F.lit(ANYWHERE))))
    key = ["doc_id", "item_id", "reading", "apart"]
    shares = judged.groupBy(*key).agg(
        (F.count_distinct("item_place") / F.max("n_windows")).alias("share"),
        (F.count_distinct(F.when(F.col("worded"), F.col("item_place"))) / F.max("n_worded")).alias("worded_share")
    ).where(F.least("share", "worded_share") >= min_share).drop("worded_share")
    # A sentence that begins with the same word on both sides says nothing about names.
    slots = judged.select(*key, F.explode("slots").alias("slot")).select(*key, "slot.*").where("not (begins and a = b)")
    votes = slots.select(*key, "place", "a", "b").distinct().groupBy(*key, "a", "b").agg(F.count("*").alias("n"))
    agreement = votes.groupBy(*key, "a").agg(F.max("n").alias("most"), F.sum("n").alias("all")).groupBy(*key).agg(
        (F.sum("most") / F.sum("all")).alias("agreement"))
    return shares.join(agreement, key, "left").withColumn("agreement", F.coalesce("agreement", F.lit(1.0))).where(
        F.col("agreement") >= min_agreement).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("share", "agreement")).alias("best")).select("doc_id", "item_id", "best.*")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
