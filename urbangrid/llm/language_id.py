"""Language of texts, by a small recurrent network over bytes.

Method: a gated recurrent network reads the bytes of a text in both directions and labels
every position; the probabilities of all positions are pooled into the document's. It is
trained here in numpy by backpropagation through time on a bounded sample of labelled texts.

Texts are cut into segments that are read side by side, so the work per byte is a share of
a few matrix products; every byte of every text is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbangrid.llm import blocks as B

#: Units per direction, bytes per segment, and segments read side by side.
HIDDEN_UNITS, SEGMENT, SIDE_BY_SIDE = 8, 128, 2048

#: The symbol after the 256 bytes that fills the last segment of a text.
PADDING = 256

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights by name and the languages in the order of the network's outputs."""

    weights: dict[str, np.ndarray]
    languages: list[str]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, row, unit) of one direction, and what the gradients need."""
    n = u.shape[0]
    h = np.zeros((x.shape[1], n), np.float32)
    states, kept = np.empty((len(x), x.shape[1], n), np.float32), []
    for t, symbols in enumerate(x):
        given = w[symbols]
        gates = _sigmoid(given[:, :2 * n] + h @ u[:, :2 * n])  # update, reset
        update, reset = gates[:, :n], gates[:, n:]
        past = reset * h
        new = np.tanh(given[:, 2 * n:] + past @ u[:, 2 * n:])
        kept.append((h, update, reset, past, new))
        h = new + update * (h - new)
        states[t] = h
    return states, kept


def _unread(x: np.ndarray, w: np.ndarray, u: np.ndarray, kept: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's weights, going back through time."""
    n = u.shape[0]
    dw, du = np.zeros_like(w), np.zeros_like(u)
    dh = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        h, update, reset, past, new = kept[t]
        dh = dh + grad[t]
        d_new = dh * (1 - update) * (1 - new * new)
        d_past = d_new @ u[:, 2 * n:].T
        d_gates = np.concatenate([dh * (h - new) * update * (1 - update), d_past * h * reset * (1 - reset)], axis=1)
        du[:, 2 * n:] += past.T @ d_new
        du[:, :2 * n] += h.T @ d_gates
        np.add.at(dw, x[t], np.concatenate([d_gates, d_new], axis=1))
        dh = dh * update + d_past * reset + d_gates @ u[:, :2 * n].T
    return dw, du


def _label(x: np.ndarray, weights: dict[str, np.ndarray]):
    """Class probabilities at every position (time, row, class)."""
    forward, kept_f = _read(x, weights["w_f"], weights["u_f"])
    backward, kept_b = _read(x[::-1], weights["w_b"], weights["u_b"])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    logits = both @ weights["out"] + weights["bias"]
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    return p, both, kept_f, kept_b


def train(segments: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 6, rate: float = 0.01,
          hidden: int = HIDDEN_UNITS) -> LanguageModel:
    """Fit the network to segments (row, byte) and their class numbers."""
    r = np.random.default_rng(0)
    size = lambda *shape: (r.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
    weights = {"w_f": size(257, 3 * hidden), "u_f": size(hidden, 3 * hidden), "w_b": size(257, 3 * hidden),
               "u_b": size(hidden, 3 * hidden), "out": size(2 * hidden, len(languages)),
               "bias": np.zeros(len(languages), np.float32)}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    spread = {k: np.zeros_like(v) for k, v in weights.items()}
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    balance = (1 / np.maximum(share, 1e-9) / len(languages)).astype(np.float32)  # rare languages count as much
    step = 0
    for _ in range(passes):
        order = r.permutation(len(segments))
        for a in range(0, len(order), 256):
            rows = order[a:a + 256]
            x, y = segments[rows].T, labels[rows]
            p, both, kept_f, kept_b = _label(x, weights)
            valid = (x != PADDING).astype(np.float32)
            p[:, np.arange(len(y)), y] -= 1
            p *= (valid * balance[y] / valid.sum())[:, :, None]
            d_both = p @ weights["out"].T
            grads = {"out": np.einsum("trh,trc->hc", both, p), "bias": p.sum(axis=(0, 1))}
            grads["w_f"], grads["u_f"] = _unread(x, weights["w_f"], weights["u_f"], kept_f, d_both[:, :, :hidden])
            grads["w_b"], grads["u_b"] = _unread(x[::-1], weights["w_b"], weights["u_b"], kept_b, d_both[::-1, :, hidden:])
            step += 1
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel({k: v.astype(np.float32) for k, v in weights.items()}, languages)


def cut_segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of one segment, and the text of each row."""
    counts = (np.diff(ends) + SEGMENT - 1) // SEGMENT
    doc = np.repeat(np.arange(len(counts)), counts)
    first = ends[:-1][doc] + SEGMENT * (np.arange(len(doc)) - np.repeat(np.append(0, np.cumsum(counts)[:-1]), counts))
    at = first[:, None] + np.arange(SEGMENT)
    inside = at < ends[1:][doc][:, None]
    rows = np.full(at.shape, PADDING, np.int16)
    rows[inside] = data[at[inside]]
    return rows, doc


def pooled(model: LanguageModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean class probabilities over all positions of each text."""
    total = np.zeros((len(ends) - 1, len(model.languages)))
    for first in range(0, len(ends) - 1, 256):  # bounds the rows held at once, but for single long texts
        part = ends[first:first + 257]
        rows, doc = cut_segments(data[part[0]:part[-1]], part - part[0])
        for a in range(0, len(rows), SIDE_BY_SIDE):
            x = rows[a:a + SIDE_BY_SIDE].T
            p, *_ = _label(x, model.weights)
            p *= (x != PADDING)[:, :, None]
            np.add.at(total, first + doc[a:a + SIDE_BY_SIDE], p.sum(axis=0))
    return total / np.maximum(np.diff(ends), 1)[:, None]


def learn_languages(labelled: DataFrame, texts: int = 1000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel | None:
    """Train on a sample of at most ``texts`` texts of each language, one segment from a place chosen by hash in each.

    The texts with the smallest hashes are taken. Of a common language only hashes below a bound
    are looked at, which leaves about twice as many, so the tasks send little however many they are.
    Returns None if no text with a letter has a label.
    """
    key, text, lang = F.xxhash64(F.col(id_col).cast("string")), F.col(text_col).cast("string"), F.col(lang_col).cast("string")
    able = labelled.where(lang.isNotNull() & text.rlike("\\p{L}")).select(lang.alias("lang"), text.alias("text"), key.alias("key"))
    share = F.least(F.lit(1.0), F.lit(2.0 * texts + 100) / F.count("*"))
    bounds = able.groupBy("lang").agg(share.alias("share"))
    start = F.pmod(F.xxhash64("key"), F.greatest(F.length("text") - SEGMENT, F.lit(1))).cast("int") + 1
    few = able.join(F.broadcast(bounds), "lang").where((F.col("key") / 2.0 ** 64 + 0.5) <= F.col("share"))  # a row for each language
    pieces = few.select("lang", "key", F.substring("text", start, F.lit(SEGMENT)).alias("piece"))
    order = Window.partitionBy("lang").orderBy("key", "piece")
    rows = pieces.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts).orderBy("key", "piece", "lang").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    cut = pa.chunked_array([pa.array([r.piece.encode()[:SEGMENT] for r in rows], pa.large_binary())])
    segments, doc = cut_segments(*B.bytes_of(cut))
    return train(segments, np.array([languages.index(r.lang) for r in rows])[doc], languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (pooled probability of that language) of every document.

    A text that is null or has no letter gets `und` with score 0, and so do all texts if the
    model is None. Only the text is read. Repeated and null ids keep their rows.
    """

    def run(batches):
        for batch in batches:
            langs, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            if model is not None:
                p = pooled(model, *B.bytes_of(pa.chunked_array([batch.column(1)])))
                best = p.argmax(axis=1)
                for i, text in enumerate(batch.column(1).to_pylist()):
                    if text and LETTER.search(text):
                        langs[i] = model.languages[best[i]]
                        scores[i] = min(1.0, p[i, best[i]])
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a network trained on the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
