"""Repeat removal by bytes and by words, against brute-force versions on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from urbangrid.llm import blocks, suffix_dedup
from urbangrid.llm.substring_dedup import remove_repeated_passages
from urbangrid.llm.suffix_dedup import equal_strings, remove_repeated_strings


def mixed_texts(seed, n=60):
    """Random words with copies, shared passages, long runs of one letter, nulls and empty texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    shared = [" ".join(word() for _ in range(r.randint(8, 90))) for _ in range(6)]
    out = [None, "", " \n\t", "a" * 300, "b" + "a" * 120, "one", "x y " * 90]
    for _ in range(n):
        parts = [" ".join(word() for _ in range(r.randint(0, 40)))]
        parts += r.sample(shared, r.randint(0, 2)) + [" ".join(word() for _ in range(r.randint(0, 30)))]
        out.append(r.choice([" ", "\n", "  "]).join(parts))
    out += r.sample(out, 12) + [out[9] + "!", out[10][3:]]
    r.shuffle(out)
    return out


def bytes_by_brute_force(texts, length):
    seen, out = {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        cut = bytearray(len(raw))
        for a in range(len(raw) - length + 1):
            if seen.setdefault(raw[a:a + length], i) < i:
                cut[a:a + length] = b"\1" * length
        kept = bytes(b for b, c in zip(raw, cut) if not c)
        out[i] = (len(raw), sum(cut), len(re.findall(b"\1+", bytes(cut))), hashlib.sha256(kept).hexdigest())
    return out


def words_by_brute_force(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[a:a + length]) for w in words for a in range(len(w) - length + 1))
    out = {}
    for i, w in enumerate(words):
        cut = [False] * len(w)
        for a in range(len(w) - length + 1):
            if seen[tuple(w[a:a + length])] > 1:
                cut[a:a + length] = [True] * length
        kept = " ".join(x for x, c in zip(w, cut) if not c)
        out[i] = (len(w), sum(cut), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.fixture(params=["one block", "many blocks"])
def block_size(request, monkeypatch):
    if request.param == "many blocks":
        real = blocks.in_blocks
        monkeypatch.setattr(blocks, "in_blocks", lambda *a, **k: real(*a, **k, block_bytes=3000))
        monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 2000)


@pytest.mark.parametrize("common", [4096, 3])
def test_strings_like_brute_force(make_docs, monkeypatch, block_size, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    texts = mixed_texts(common)
    rows = remove_repeated_strings(make_docs(texts)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}
    assert len(rows) == len(texts)
    assert got == bytes_by_brute_force(texts, 50)


@pytest.mark.parametrize("length", [35, 12])
def test_passages_like_brute_force(make_docs, block_size, length):
    texts = mixed_texts(length)
    rows = remove_repeated_passages(make_docs(texts), length).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}
    assert len(rows) == len(texts)
    assert got == words_by_brute_force(texts, length)


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_repeated_passages])
def test_repeated_ids_nulls_and_empty_tables(make_docs, operator):
    long = " ".join(f"word{i}" for i in range(60))
    rows = operator(make_docs([(3, long), (3, long), (None, long), (None, None)])).collect()
    assert len(rows) == 4
    removed = sorted((r.doc_id or -1, r.n_removed) for r in rows)
    whole = 60 if operator is remove_repeated_passages else len(long)
    first = whole if operator is remove_repeated_passages else 0
    assert removed == [(-1, 0), (-1, whole), (3, first), (3, first)]
    assert operator(make_docs([])).collect() == []


def test_groups_of_equal_strings():
    r = random.Random(5)
    text = bytes(r.choice(b"ab") for _ in range(3000)) * 2 + bytes(r.choice(b"abc") for _ in range(500))
    order, begins = equal_strings(np.frombuffer(text, np.uint8), 30)
    circle = text + text[:30]
    strings = [circle[i:i + 30] for i in order]
    assert strings == sorted(strings)
    assert begins.tolist() == [i for i in range(len(text)) if i == 0 or strings[i] != strings[i - 1]]


def test_share_of_common_grams_does_not_grow_with_the_corpus():
    assert suffix_dedup.common_from(10 ** 6) == suffix_dedup.COMMON
    assert suffix_dedup.common_from(4 << 30) == 4 * suffix_dedup.common_from(1 << 30)
    assert suffix_dedup.common_from(1 << 50) == 65536  # what one bucket can hold
