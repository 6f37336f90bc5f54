"""The training-data pipeline on made-up documents; credentials in them are made up too."""

import random

from pyspark.sql import types as T

import corpus_pipeline


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinorstl") for _ in range(r.randint(2, 8))) for _ in range(words))


def write(spark, make_docs, folder, texts, items):
    make_docs(texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_decision_takes_effect(spark, make_docs, tmp_path):
    clean = [prose(i) for i in range(8)]
    leak = prose(90, 30)
    texts = [*clean, clean[2], clean[3].upper(), f"{prose(50)} {leak} {prose(51)}", f"{prose(60)} token = abcdefghijklmnop1 {prose(61)}", None, "12 34 !!"]
    folder = write(spark, make_docs, tmp_path, texts, [leak])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == [*range(8), 11]
    assert [rows[i].decoded for i in range(8)] == clean
    assert rows[11].decoded == f"{prose(60)} [secret] {prose(61)}"


def test_stages_keep_columns_and_bear_odd_tables(spark, make_docs, tmp_path):
    docs = make_docs([(None, None), (None, prose(1)), (4, prose(2)), (4, prose(2)), (5, None), (6, "")])
    odd = docs.selectExpr("*", "'x' as block", "1 as hash", "2 as fp", "3 as _found0", "'y' as blob")
    folder = write(spark, make_docs, tmp_path, [], [None])
    for given in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, given, folder)
            assert out.columns == given.columns
            out.collect()
        corpus_pipeline.encode(spark, given, folder).collect()
