"""Quality rules: how far a document's letters and common words are from real language.

Method: distribution divergence. The characters of a text fall into classes, and its words
into the common words of several languages and all others. Both histograms are compared
with those of each language in the collection by Jensen-Shannon distance (base 2, from 0
to 1). A text far from every language is refused; too short a text is not judged this way.

Most words of any text are not common ones, so word distances are small numbers. Each is
therefore given as a share of the distance that a text without common words has to the same
language: such a text is at 1, typical prose below 0.6. Common words are too few in short
texts to tell, so only longer ones are judged by words.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.session import ensure_local_checkpoint_dir

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "that", "is", "was", "for", "with"),
    "de": ("der", "die", "und", "das", "den", "von", "nicht", "ist", "sich", "ein"),
    "fr": ("le", "la", "les", "des", "et", "est", "que", "dans", "pour", "pas"),
    "es": ("el", "los", "las", "del", "y", "con", "por", "una", "para", "como"),
}

#: Characters of each class, as a regular expression class; what is left over is letters and other characters.
CHARACTER_CLASSES = {"digits": "0-9", "marks": ".,;:!?'\"()\\-", "symbols": "#*$%&|<>"}

WORD_SEPARATORS = "[\\x20\\x09-\\x0D]+"
_POSITION_BITS = 30


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_SEPARATORS), lambda w: w != "")


def _repeated_line_count(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _places_found_twice(packed: Column) -> Column:
    """Places whose key (the upper bits) equals a neighbour's, from sorted packed keys and places."""
    key = lambda x: F.shiftrightunsigned(x, _POSITION_BITS)
    place = lambda x: x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    n = F.size(packed)
    pairs = F.zip_with(F.slice(packed, 1, F.greatest(n - 1, F.lit(0))), F.slice(packed, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.when(key(a) == key(b), F.array(place(a), place(b))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in a window of three that occurs twice or more in the text.

    Windows are first matched by a hash; those that match are then compared word by word.
    """
    last = F.size("words") - 2
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    packed = F.when(last > 1, F.sort_array(F.transform(
        F.sequence(F.lit(0), last - 1),
        lambda i: F.shiftleft(window(i), _POSITION_BITS).bitwiseOR(i.cast("long")))))
    df = df.withColumn("packed", packed)
    df = df.withColumn("maybe", F.coalesce(_places_found_twice(F.col("packed")), F.array().cast("array<bigint>"))).drop("packed")
    exact = F.array_sort(F.transform("maybe", lambda i: F.struct(
        F.get("words", i.cast("int")).alias("a"), F.get("words", i.cast("int") + 1).alias("b"),
        F.get("words", i.cast("int") + 2).alias("c"), i.alias("i"))))
    df = df.withColumn("exact", exact).drop("maybe")
    n = F.greatest(F.size("exact") - 1, F.lit(0))
    same = lambda x, y: (x.a == y.a) & (x.b == y.b) & (x.c == y.c)
    both = F.zip_with(F.slice("exact", 1, n), F.slice("exact", 2, n),
                      lambda x, y: F.when(same(x, y), F.array(x.i, x.i + 1, x.i + 2, y.i, y.i + 1, y.i + 2)))
    covered = F.array_distinct(F.flatten(F.filter(both, lambda p: p.isNotNull())))
    return df.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("exact")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts that the rules use, one row per document."""
    common = [w for words in COMMON_WORDS.values() for w in words]
    df = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    df = df.select("doc_id", "lang", "text", _words(F.col("text")).alias("words"))
    df = _with_repeated_words(df)
    # Only the few characters and words that count are kept, and then counted by what removing each takes away.
    kept = "[^" + "".join(CHARACTER_CLASSES.values()) + "]+"
    usual = F.filter("words", lambda w: w.isin(common + [w.capitalize() for w in common]))
    df = df.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _repeated_line_count(F.col("text")).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.regexp_replace("text", kept, "").alias("chars"),
        F.concat(F.lit(" "), F.lower(F.array_join(usual, "  ")), F.lit(" ")).alias("usual"))
    less = lambda all_, rest: (F.length(all_) - F.length(rest)).cast("double")
    df = df.withColumns({
        "classes": F.array(*(less("chars", F.regexp_replace("chars", f"[{c}]+", "")) for c in CHARACTER_CLASSES.values())),
        "usual": F.array(*(less("usual", F.replace("usual", F.lit(f" {w} "), F.lit(""))) / (len(w) + 2) for w in common))})
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", F.get("classes", list(CHARACTER_CLASSES).index("symbols")).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words",
        F.concat(F.array(F.col("word_chars") - total("classes")), "classes").alias("classes"),
        F.concat(F.array(F.col("n_words") - total("usual")), "usual").alias("usual"))


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda s, x: s + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Shares of each character class and common word over all documents of each language.

    ``farthest`` is the distance of a text without common words.
    """
    sums = lambda name, n: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(n)))
    n_common = 1 + sum(map(len, COMMON_WORDS.values()))
    return measured.where("lang is not null and n_words > 0").groupBy("lang").agg(
        sums("classes", len(CHARACTER_CLASSES) + 1).alias("classes"), sums("usual", n_common).alias("usual")).select(
        "lang", _shares(F.col("classes")).alias("ref_classes"), _shares(F.col("usual")).alias("ref_usual")).withColumn(
        "farthest", js_distance(F.array(F.lit(1.0), *[F.lit(0.0)] * (n_common - 1)), F.col("ref_usual")))


def judge(docs: DataFrame, min_words: int = 50, max_class_distance: float = 0.35, max_word_distance: float = 0.75,
          min_words_for_word_distance: int = 100, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Verdict and measures of every document.

    A text fails the base rules with fewer than ``min_words`` words or with over half of its
    words in repeated three-word windows. The others are kept if some language's histograms
    are within both distances. Languages without listed common words are judged by
    characters alone, and only texts labelled with them or not at all may be near them. The
    word distance counts from ``min_words_for_word_distance`` words on. If no document names
    a language there is nothing to compare with, and the base rules decide. A null text has
    no words; repeated and null ids keep their rows. References are a row per language, put into one row before they meet documents.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    measured = measure(docs, id_col, text_col, lang_col).checkpoint()
    references = language_references(measured).agg(F.collect_list(F.struct("lang", "ref_classes", "ref_usual", "farthest")).alias("refs"))
    df = measured.select("*", _shares(F.col("classes")).alias("p"), _shares(F.col("usual")).alias("w")).crossJoin(references)
    long_enough = F.col("n_words") >= min_words_for_word_distance
    listed = lambda r: r.lang.isin(*COMMON_WORDS)
    comparable = F.filter("refs", lambda r: listed(r) | F.coalesce(r.lang == F.col("lang"), F.lit(True)))
    distances = F.transform(comparable, lambda r: F.struct(
        js_distance(F.col("p"), r.ref_classes).alias("class_distance"),
        F.when(listed(r), F.when(r.farthest > 0, js_distance(F.col("w"), r.ref_usual) / r.farthest).otherwise(1.0)).alias("word_distance")))
    distances = F.transform(distances, lambda d: F.struct(
        F.greatest(d.class_distance / max_class_distance, F.when(long_enough, d.word_distance / max_word_distance)).alias("worst"),
        d.class_distance.alias("class_distance"), d.word_distance.alias("word_distance")))
    df = df.withColumn("nearest", F.array_min(distances))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                     (~failed & F.coalesce(F.col("nearest.worst") <= 1, F.lit(True))).alias("kept"),
                     "nearest.class_distance", "nearest.word_distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
