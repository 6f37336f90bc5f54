"""The language network: gradients, held-out accuracy and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from urbangrid.llm import language_id
from urbangrid.llm.language_id import document_languages, identify_languages, learn_languages


def test_gradients_match_small_changes():
    r = np.random.default_rng(1)
    x = r.integers(0, 257, (7, 3))
    w, u = r.standard_normal((257, 12)), r.standard_normal((4, 12))
    weight = r.standard_normal((7, 3, 4))
    loss = lambda: float((language_id._read(x, w, u)[0].astype(np.float64) * weight).sum())
    _, kept = language_id._read(x, w, u)
    dw, du = language_id._unread(x, w, u, kept, weight)
    for a, grad in ((w, dw), (u, du)):
        for i, j in ((int(x[3, 1]) if a is w else 2, 5), (int(x[0, 0]) if a is w else 1, 9), (int(x[6, 2]) if a is w else 0, 1)):
            a[i, j] += 1e-2
            up = loss()
            a[i, j] -= 2e-2
            down = loss()
            a[i, j] += 1e-2
            assert abs((up - down) / 2e-2 - grad[i, j]) < 1e-2 * max(1, abs(grad[i, j]))


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_odd_texts_and_nothing_to_learn_from(make_docs):
    docs = make_docs([None, "", "123 !?", "words", (None, "a"), (3, "b" * 100_000)])
    model = learn_languages(docs)
    assert model.languages == ["en"]
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.lang_pred) for r in identify_languages(docs, model).collect())
    assert got == [(-1, "en"), (0, "und"), (1, "und"), (2, "und"), (3, "en"), (3, "en")]
    assert learn_languages(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(make_docs([]), model).collect() == []


def test_a_rare_language_is_learned_and_signs_are_no_letters(make_docs):
    words = {"en": "the quick brown fox jumps over lazy dogs".split(), "el": "καλημέρα κόσμε πώς είσαι σήμερα φίλε μου".split()}
    r = np.random.default_rng(4)
    text = lambda lang: " ".join(r.choice(words[lang], 30))
    docs = make_docs([text("en") for _ in range(6000)] + [text("el") for _ in range(3)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 6000, "en").otherwise("el"))
    model = learn_languages(docs)
    assert model.languages == ["el", "en"]
    got = identify_languages(make_docs([text("el"), text("en"), "12 ½ ²", "٣ _"]), model).collect()
    assert [x.lang_pred for x in got] == ["el", "en", "und", "und"]
