"""Token counts of the fields and sections of documents, from one encoding of the whole.

Encoding parts separately gives other tokens than encoding the document, because tokens
cross the borders between parts. Here the whole document is encoded once, each token keeps
the span it covers, and the spans are joined to the intervals of the parts.

A token that crosses a border belongs to one part by an explicit rule: ``start`` gives it to
the part that holds its first byte, ``most`` to the part that holds most of its bytes (the
earlier one in a tie). So the counts of the parts always add up to the document's count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.llm.bpe import Vocabulary, text_groups, tokenizer_path

RESULT_SCHEMA = "doc_id long, n_tokens long, n_sections long, n_crossing long, section_tokens array<long>"


def attribute(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each part, and how many tokens cross a border; both end lists are ascending byte positions."""
    if not len(token_ends):
        return np.zeros(len(part_ends), np.int64), 0
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(part_ends, starts, side="right")
    last = np.searchsorted(part_ends, token_ends, side="left")
    owner = first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for t in crossing.tolist():
            edges = np.concatenate([[starts[t]], part_ends[first[t]:last[t]], [token_ends[t]]])
            owner[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(part_ends)), len(crossing)


def count_section_tokens(docs: DataFrame, vocabulary: Vocabulary, fields: tuple[str, ...] = ("text",),
                         sections: bool = True, rule: str = "start", id_col: str = "doc_id") -> DataFrame:
    """Tokens of each part of every document.

    The document is its fields joined by line feeds. With ``sections`` every line is a part,
    else every field; a line feed belongs to the part that it ends. Returns doc_id,
    n_tokens, n_sections, n_crossing (tokens over a border) and section_tokens, in order.
    A null field is empty; an empty text is one section without tokens; repeated and null
    ids keep their rows.
    """
    if rule not in ("start", "most"):
        raise ValueError("rule must be start or most")

    def run(batches):
        size = np.zeros(max(vocabulary.bytes) + 1, np.int64)
        for i, token in vocabulary.bytes.items():
            size[i] = len(token)
        for batch in batches:
            values = [[v or "" for v in c.to_pylist()] for c in batch.columns[1:]]
            texts = list(map("\n".join, zip(*values)))
            at = 0
            for group in text_groups(texts):
                rows = []
                for k, (text, ids) in enumerate(zip(group, vocabulary.encode_all(group)), at):
                    raw = text.encode()
                    if sections:
                        ends = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1, len(raw))
                    else:
                        ends = np.cumsum([len(v[k].encode()) + 1 for v in values])
                        ends[-1] -= 1
                    rows.append((len(ids), len(ends), *attribute(np.cumsum(size[ids]) if ids else size[:0], ends, rule)))
                n, parts, tokens, crossing = zip(*rows)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(group)), pa.array(n, pa.int64()), pa.array(parts, pa.int64()),
                     pa.array(crossing, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))],
                    names=["doc_id", "n_tokens", "n_sections", "n_crossing", "section_tokens"])
                at += len(group)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       *(F.col(f).cast("string").alias(f"field_{i}") for i, f in enumerate(fields))
                       ).mapInArrow(run, RESULT_SCHEMA)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted in the encoding of the whole text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_section_tokens(docs, Vocabulary.from_file(tokenizer_path()))
