"""Fill-in-the-middle examples against a plain version with regular expressions, on made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from urbangrid.llm.fill_in_middle import express_lanes, fill_in_middle, place_of, restored, unit_starts

ODD = [None, "", " ", "word", "a" * 9000, "été naïve 中文 🙂🙂 end", "x <P> y", "<S>", "tail <M>", "a<", "<<S<P", "\n\n\r\t", "A1b2[c`{z@"]


def plain_version(doc_id, text, seed=1):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_like_the_plain_version_and_back(make_docs):
    r = random.Random(4)
    parts = ["the", "Of", " ", " ", "\n", "é", "🙂", "<", "S>", "P", ">", "$1", "\\", "42", "中"]
    given = ODD + ["".join(r.choice(parts) for _ in range(r.choice((3, 40, 900)))) for _ in range(400)]
    rows = fill_in_middle(make_docs(given)).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(given)
    assert {x.form for x in rows} == {"plain", "psm", "spm"}
    for x in rows:
        assert tuple(x)[1:6] == plain_version(x.doc_id, given[x.doc_id])
        assert x.restored == (given[x.doc_id] or "")


@pytest.mark.parametrize("n", [1, 16, 17, 256, 257, 5000])
def test_every_rank_is_reached(n):
    r = random.Random(n)
    text = "".join(r.choice(["ab", " ", "c", "-"]) for _ in range(n))
    starts = unit_starts(text)
    lanes = express_lanes(starts, len(text))
    assert len(lanes) == 1 or len(lanes[-1][0]) <= 16
    for rank in range(0, len(starts) + 1, max(1, n // 300)):
        assert place_of(lanes, rank) == [*starts, len(text)][rank]


def test_null_and_repeated_ids_clashing_columns_and_empty_tables(make_docs):
    docs = make_docs([(None, "one two three"), (7, "one two three"), (7, "one two three")])
    rows = fill_in_middle(docs.withColumns({"output": F.lit(1), "form": F.lit(2), "n": F.lit(3)})).collect()
    assert sorted(x.doc_id or 0 for x in rows) == [0, 7, 7]
    assert len({x.output for x in rows if x.doc_id == 7}) == 1
    assert fill_in_middle(make_docs([])).collect() == []
