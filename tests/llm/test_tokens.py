"""Encoding against the tokenizers library, exact round trips, and token counts by section."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbangrid.llm.bpe import Vocabulary, encode_documents, tokenizer_path
from urbangrid.llm.token_counts import attribute, count_section_tokens

ODD = [None, "", " ", "\n\n  \n", "a" * 5000, "the the's 'll can't", "été naïve Straße ño 中文字符 🙂🙂‍🔥", "x<|endoftext|>y <|endoftext|>",
       "123 4567,89.0 #*$%&|<>", "   tab\tend ", "supercalifragilisticexpialidocious", "\x00\x7f\x85"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def texts():
    r = random.Random(2)
    parts = "the of ing tion er and ä ß que \n   ' , . 1 23 é An In 🙂 \t zz".split(" ") + [" ", " "]
    return ODD + ["".join(r.choice(parts) for _ in range(r.randint(1, 200))) for _ in range(300)]


def test_ids_and_text_like_the_library(spark, make_docs, vocabulary, library):
    given = texts()
    rows = encode_documents(make_docs(given), vocabulary).collect()
    assert len(rows) == len(given)
    for r in rows:
        ids = library.encode(given[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (given[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


def test_decoding_part_of_a_character(vocabulary, library):
    ids = library.encode("🙂é", add_special_tokens=False).ids
    for n in range(len(ids) + 1):
        assert vocabulary.decode(ids[:n]) == library.decode(ids[:n], skip_special_tokens=False)


def test_words_are_learned_again_after_forgetting(monkeypatch, vocabulary, library):
    monkeypatch.setattr("urbangrid.llm.bpe.REMEMBERED_WORDS", 3)
    for text in ("one two three four", "two five", "one two"):
        assert vocabulary.encode_all([text]) == [library.encode(text).ids]


@pytest.mark.parametrize("rule", ["start", "most"])
def test_sections_add_up(make_docs, vocabulary, rule):
    given = texts()
    for r in count_section_tokens(make_docs(given), vocabulary, rule=rule).collect():
        text = given[r.doc_id] or ""
        assert sum(r.section_tokens) == r.n_tokens == len(vocabulary.encode_all([text])[0])
        assert r.n_sections == len(r.section_tokens) == text.count("\n") + 1


def test_fields(make_docs, vocabulary):
    row, = count_section_tokens(make_docs(["one two"]), vocabulary, ("lang", "text"), sections=False).collect()
    assert row.section_tokens == [2, 2] and row.n_crossing == 0
    assert count_section_tokens(make_docs([]), vocabulary).collect() == []


def test_border_rules():
    tokens, parts = np.array([2, 7, 9]), np.array([3, 9])  # the second token has one byte before the border, four after
    assert [x.tolist() if i == 0 else x for i, x in enumerate(attribute(tokens, parts, "start"))] == [[2, 1], 1]
    assert [x.tolist() if i == 0 else x for i, x in enumerate(attribute(tokens, parts, "most"))] == [[1, 2], 1]
    assert attribute(np.array([9]), np.array([3, 3, 9]), "most")[0].tolist() == [0, 0, 1]
