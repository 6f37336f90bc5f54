"""Benchmark items in documents, verbatim and with other numbers and names. All texts are made up."""

import random

import pytest
from pyspark.sql import types as T

from urbangrid.llm.decontamination import find_benchmark_items

ITEM = "A train leaves with Anna at 9 and travels 120 km before Anna meets Bob after 3 hours on the road. How far did Bob go?"


@pytest.fixture
def items(spark):
    def make(texts):
        return spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())]))

    return make


def found(docs, items):
    return sorted((r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect())


def test_same_template_with_consistent_values(make_docs, items):
    other = ITEM.replace("Anna", "Carol").replace("Bob", "Dave").replace("120 km", "75 miles").replace("3", "2")
    mixed = "A train leaves with Carol at 7 and travels 75 km before Eve meets Dave after 2 hours on the road. How far did Frank go?"
    docs = make_docs([f"Before. {ITEM} After.", f"Some words first. {other}", mixed.replace("Carol", "Xen"), "A train leaves at nine.", None, "", " "])
    pairs = {r.doc_id: r for r in find_benchmark_items(docs, items([ITEM])).collect()}
    assert {0, 1} <= pairs.keys() <= {0, 1, 2}
    assert pairs[0].share == 1 and pairs[0].agreement == 1 and pairs[1].agreement == 1
    scrambled = " ".join(w if w not in ("Anna", "Bob") else f"Name{i}" for i, w in enumerate(ITEM.split()))
    assert found(make_docs([scrambled + " " + scrambled.replace("Name", "Other")]), items([ITEM])) == []


def test_verbatim_copy_beside_a_version_with_other_values(make_docs, items):
    other = "A train leaves with Carol at 7 and travels 75 miles before Carol meets Dave after 2 days on the road. How far did Dave go?"
    assert found(make_docs([f"{ITEM} {other}", f"{other} Some words between. {ITEM}"]), items([ITEM])) == [(0, 0), (1, 0)]


def test_names_that_begin_sentences(make_docs, items):
    item = "Anna has 5 apples. Bob gives her 3 more apples. How many apples does Anna have now?"
    other = item.replace("Anna", "Carol").replace("Bob", "Dave")
    assert found(make_docs([other, f"and then {other}", "Carol has 5 apples. How many does she need?"]), items([item])) == [(0, 0), (1, 0)]


def test_long_documents_and_clean_ones(make_docs, items):
    r = random.Random(1)
    words = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    bench = [words(r.randint(12, 60)) for _ in range(20)]
    docs = [words(300) for _ in range(40)]
    docs += [f"{words(2000)} {bench[i]} {words(9)}" for i in range(20)]
    docs += [f"{words(30)} {' '.join(bench[i].split()[:6])} {words(9)}" for i in range(20)]
    assert found(make_docs(docs), items(bench)) == [(40 + i, i) for i in range(20)]


def test_short_null_and_repeated_rows(make_docs, items):
    bench = items(["two words", None, "", ITEM])
    docs = make_docs([(1, "two words"), (1, "two words"), (2, "two words more"), (None, ITEM), (3, ITEM)])
    assert found(docs, bench.union(bench)) == [(1, 0), (3, 3)]
    assert found(make_docs([]), bench) == [] and found(docs, items([])) == []


LISTS = ["Sort the numbers 5 3 9 1 7 2 8 4 6 0 from the smallest to the largest.", "Find the median of 12, 15, 11, 19, 13, 18, 17",
         "Continue this series: 2 4 6 8 10 12 14 16", "31 41 59 26 53 58 97 93", "3 1 4"]


def test_items_that_list_numbers(make_docs, items):
    docs = [f"Some words before it. {x} And after it." for x in LISTS[:4]] + [LISTS[4]]
    tables = ["Measured values of 3 8 7 6 1 2 9 5 4 4 1 8 2 7 and more", " ".join(str(i * 7 % 101) for i in range(400)),
              "Row 1 2 3 4 5 6 7 8 9", "2 7 1", "the numbers 1 2 3 4 5 6 7 8 9 10 11 12 are listed"]
    assert found(make_docs(docs + tables), items(LISTS)) == [(i, i) for i in range(5)]
    other = "Some words before it. Sort the numbers 4 8 1 2 9 7 5 3 0 6 from the smallest to the largest."
    assert found(make_docs([other]), items(LISTS)) == [(0, 0)]


def test_long_tables_are_compared_in_step(make_docs, items):
    table = "Values: " + " ".join(str(i * 7919 % 10007) for i in range(8000))
    other = "Values: " + " ".join(str(i * 7907 % 10007) for i in range(8000))
    assert found(make_docs([table, other]), items([table])) == [(0, 0)]


def plain_windows(words, start, size=5):
    return [tuple(w if w.isalpha() else "#" for w in words[i:i + size]) for i in range(start, len(words) - size + 1)]


def test_like_a_plain_comparison_at_each_distance(make_docs, items):
    r = random.Random(11)
    vocabulary = ["w" + c for c in "abcdefghijklmnop"]
    make = lambda n: [r.choice(vocabulary) if r.random() < 0.5 else str(r.randint(1, 999)) for _ in range(n)]
    bench = [make(r.randint(12, 40)) for _ in range(15)]
    docs = []
    for i in range(60):
        copy = list(bench[i % 15])
        for _ in range(r.choice((0, 0, 1, 2, 4))):
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
        docs.append(make(r.randint(6, 30)) + copy + make(r.randint(6, 30)))
    expected = set()
    for d, doc in enumerate(docs):
        for b, item in enumerate(bench):
            for apart in range(len(doc)):
                other = plain_windows(doc, apart)
                ours = plain_windows(item, 0)
                same = [x == y for x, y in zip(ours, other)] + [False] * (len(ours) - len(other))
                worded = [s for s, x in zip(same, ours) if set(x) != {"#"}]
                if min(sum(same) / len(ours), sum(worded) / len(worded)) >= 0.8:
                    expected.add((d, b))
    got = set(found(make_docs([" ".join(d) for d in docs]), items([" ".join(b) for b in bench])))
    assert expected <= got and len(expected) > 25
    assert all(d % 15 == b for d, b in got)
