"""Byte-pair encoding and decoding with a ready vocabulary.

Method: prefix-sharing trie traversal. The encoding of a prefix is settled by its last
token: that token ends the prefix, and the pair it forms with the last token of what comes
before would not be merged differently. Distinct words are visited in the order of a
depth-first walk over their trie, keeping the last token of every prefix on the current
path, so a prefix that many words share is worked out once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge ranks and the memory of words and pairs seen so far."""

    def __init__(self, tokens: dict[bytes, int], merges: dict[tuple[int, int], tuple[int, int]], special: dict[str, int]):
        self.ids, self.merges, self.special = tokens, merges, special
        self.bytes = {i: t for t, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        lengths = defaultdict(set)  # of the tokens that end in these two bytes
        for t in tokens:
            lengths[t[-2:]].add(len(t))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        self._forget()

    def _forget(self):
        self.words: dict[str, tuple[int, ...]] = {s: (i,) for s, i in self.special.items()}
        self.pairs: dict[tuple[int, int], bool] = {}

    def __getstate__(self):
        return self.ids, self.merges, self.special

    def __setstate__(self, state):
        self.__init__(*state)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        return cls({bytes(map(to_byte.__getitem__, t)): i for t, i in vocab.items()}, merges, special)

    def merge(self, text: bytes) -> list[int]:
        """Encode a short text by applying the merges in rank order."""
        ids = [self.ids[bytes([b])] for b in text]
        while len(ids) > 1:
            rank, new, at = min((*self.merges.get(p, (1 << 60, 0)), i) for i, p in enumerate(zip(ids, ids[1:])))
            if rank == 1 << 60:
                break
            ids[at:at + 2] = [new]
        return ids

    def _fits(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together; before -1: the token alone."""
        key = (before, token)
        if (known := self.pairs.get(key)) is None:
            if before < 0:
                known = self.merge(self.bytes[token]) == [token]
            else:
                known = self.merge(self.bytes[before] + self.bytes[token]) == [before, token]
            self.pairs[key] = known
        return known

    def learn(self, words: set[str]) -> None:
        """Encode new words, visited in trie order so that shared prefixes are worked out once."""
        path: list[tuple[int, int]] = []  # for each prefix: its last token and where that begins
        last = b""
        for raw, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for x, y in zip(raw, last):
                if x != y:
                    break
                shared += 1
            del path[shared:]
            for end in range(len(path) + 1, len(raw) + 1):
                lengths = self.lengths.get(raw[max(0, end - 2):end], ()) if end > 1 else ()
                for n in (*lengths, 1):
                    if n <= end and (token := self.ids.get(raw[end - n:end])) is not None:
                        if self._fits(path[end - n - 1][0] if end > n else -1, token):
                            path.append((token, end - n))
                            break
            at, ids = len(raw), []
            while at:
                token, at = path[at - 1]
                ids.append(token)
            self.words[word] = tuple(reversed(ids))
            last = raw

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Token ids of many texts; the strings of special tokens become those tokens.

        New words are first collected and then learned together.
        """
        split = []
        new: set[str] = set()
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        for text in texts:
            parts = self.splitter.split(text) if self.splitter else [text]
            words = [[p] if p in self.special else WORDS.findall(p) for p in parts]
            split.append(words[0] if len(words) == 1 else [w for part in words for w in part])
            new.update(split[-1])
        self.learn(new - self.words.keys())
        known = self.words
        return [[i for w in words for i in known[w]] for words in split]

    def decode(self, ids) -> str:
        """Text of the ids; bytes that form no character become the replacement character."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Texts encoded together, in characters: bounds what a task holds besides its words.
CHARACTERS_AT_ONCE = 4_000_000


def text_groups(texts: list[str]):
    """Consecutive texts, a bounded number of characters at a time; a longer text comes alone."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                     keep: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text) and, if ``keep``, the ids and the decoded text. A
    null text is empty; repeated and null ids keep their rows. The vocabulary travels with the
    tasks, so executors need no file.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<int>, decoded string" if keep else "")

    def run(batches):
        names = {i: str(i) for i in vocabulary.bytes}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            for group in text_groups(texts):
                counts, digests, decoded, kept = [], [], [], []
                for ids in vocabulary.encode_all(group):
                    counts.append(len(ids))
                    digests.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    text = vocabulary.decode(ids)
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                    if keep:
                        kept.append((np.array(ids, np.int32), text))
                columns = [batch.column(0).slice(at, len(group)), pa.array(counts, pa.int64()),
                           pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                if keep:
                    columns += [pa.array([k[0] for k in kept], pa.list_(pa.int32())), pa.array([k[1] for k in kept], pa.string())]
                at += len(group)
                yield pa.record_batch(columns, names=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, Vocabulary.from_file(tokenizer_path()), keep=False)
