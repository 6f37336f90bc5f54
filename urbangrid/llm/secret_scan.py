"""Find secrets in texts, scanning each distinct text once for each version of the rules.

Method: an incremental ledger of blobs. A text is addressed by the SHA-256 of its content,
so copies and unchanged later versions are the same blob. The ledger lists the pairs of
blob and rule version that have been scanned; only new pairs are scanned, and the findings
are joined back to every document or path that holds the blob.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbangrid.session import ensure_local_checkpoint_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts (0: the whole), and the least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What follows the first line of a private key: all up to its last line, or the lines of a key that is cut off.
KEY_BODY = (r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:(?:\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info):[^\n]*+|[A-Za-z0-9+/=]{16,}+))*+)")

#: The first three rules are the base; their order settles the order of findings that start together.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s:/@]++:[^\s:/@]{3,}+@"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Name of this set of rules in the ledger; change it whenever a rule changes.
RULES_VERSION = "4"

FINDINGS_TYPE = "array<struct<start:int,order:int,kind:string,end:int>>"

#: Session setting with the path of a ledger that outlives a run.
LEDGER_SETTING = "spark.urbangrid.secretLedger"

#: Findings walked through together. A text with very many costs time in proportion: only the groups' ends form a long walk.
WALKED_TOGETHER = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _groups(items: Column) -> Column:
    """The items in groups of bounded size; no items are one empty group."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / WALKED_TOGETHER).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * WALKED_TOGETHER + 1, WALKED_TOGETHER))


def _with_carry(groups: Column, carry: Callable[[Column, Column], Column]) -> Column:
    """Each group with what is carried into it: 0 for the first, then ``carry`` of the value before and the group before."""
    starts = F.aggregate(groups, F.array(F.lit(0)), lambda acc, g: F.concat(acc, F.array(carry(F.element_at(acc, -1), g))))
    return F.arrays_zip(groups.alias("group"), F.slice(starts, 1, F.size(groups)).alias("start"))


def _find(text: Column, order: int, rule: Rule) -> Column:
    """Start and end (code points, end exclusive) of the rule's matches: leftmost, not overlapping.

    The pieces between matches and the matches themselves alternate, so their lengths give the places.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    steps = F.zip_with(F.zip_with(F.split(text, rule.pattern, -1), whole, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"))), counted,
        lambda s, c: F.struct(s.gap.alias("gap"), s["size"].alias("size"), F.length(c).alias("counts")))
    empty = F.array().cast(FINDINGS_TYPE)

    def walk(part: Column) -> Column:
        return F.aggregate(
            part.group, F.struct(part.start.alias("at"), empty.alias("found")),
            lambda acc, s: F.struct(
                (acc.at + s.gap + s["size"]).alias("at"),
                F.when(s.counts >= rule.least, F.concat(acc.found, F.array(F.struct(
                    (acc.at + s.gap).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                    (acc.at + s.gap + s["size"]).alias("end"))).cast(FINDINGS_TYPE))).otherwise(acc.found).alias("found"))).found

    def passed(at: Column, group: Column) -> Column:
        return F.aggregate(group, at, lambda n, s: n + s.gap + s["size"])

    groups = _groups(F.filter(steps, lambda s: s["size"].isNotNull()))
    found = F.flatten(F.transform(_let(groups, lambda g: _with_carry(g, passed)), walk))
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                   rules_version: str = RULES_VERSION, text_col: str = "text") -> DataFrame:
    """Ledger rows for the contents that this version of the rules has not scanned yet.

    Returns blob, rules_version and findings; append them to the ledger. Null is an empty text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version).select("blob"), "blob", "left_anti")
    blobs = blobs.dropDuplicates(["blob"])
    found = F.array_sort(F.concat(*(_find(F.col("text"), i, r) for i, r in enumerate(rules))))
    return blobs.select("blob", F.lit(rules_version).alias("rules_version"), found.alias("findings"))


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION,
                         text_col: str = "text") -> DataFrame:
    """``doc`` (a document with all its columns) and ``findings``: what the ledger holds for its content."""
    blob = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    known = ledger.where(F.col("rules_version") == rules_version).select("blob", "findings")
    return docs.select(F.struct("*").alias("doc"), blob.alias("blob")).join(known, "blob").select("doc", "findings")


def updated_ledger(docs: DataFrame, path: str | None) -> DataFrame:
    """The ledger at the path after scanning what is new in the documents; without a path, one of this run alone.

    New rows are appended, so earlier ones are never scanned or written again. Runs at the same
    time may scan a blob twice, which does no harm.
    """
    if path is None:
        return scan_new_blobs(docs).checkpoint()
    spark = docs.sparkSession
    scan_new_blobs(docs, spark.read.parquet(path) if path_exists(spark, path) else None).write.mode("append").parquet(path)
    return spark.read.parquet(path).dropDuplicates(["blob", "rules_version"])


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger_path: str | None = None) -> DataFrame:
    """Counts and places of the secrets in every document.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the base findings as
    kind:start:end, joined by commas) and spans (all findings, written likewise), by start
    and then in the order of the rules. A null text is empty; repeated and null ids keep
    their rows. With a ledger path, only texts that no earlier run has seen are scanned.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    df = findings_by_document(docs, updated_ledger(docs, ledger_path)).select("doc.doc_id", "findings")
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    base = F.filter("findings", lambda f: f.kind.isin(*BASE_KINDS))
    return df.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                     F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))


def mask_findings(docs: DataFrame, mark: str = "[secret]", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents with every finding replaced by the mark; overlapping findings become one mark.

    A length column, if there is one, follows the new text. Texts without findings stay as
    they are, null included, and so do all other columns.
    """
    ensure_local_checkpoint_dir(docs.sparkSession)
    whole = F.col(text_col).cast("string")
    ledger = scan_new_blobs(docs, text_col=text_col).where(F.size("findings") > 0).select("blob", "findings").checkpoint()
    blob = F.sha2(F.coalesce(whole, F.lit("")), 256)
    found = docs.select(F.struct("*").alias("doc"), whole.alias("text"), blob.alias("blob")).join(ledger, "blob", "left")
    text, findings = F.col("text"), F.col("findings")

    def furthest(at: Column, group: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(group, lambda f: f.end)))

    def masked(part: Column) -> Column:
        """The text from where the findings before this group end to where those of this group do."""
        piece = F.substring(text, part.start + 1, furthest(part.start, part.group) - part.start)
        return _let(piece, lambda piece: F.array_join(F.aggregate(
            part.group, F.struct(part.start.alias("at"), F.array().cast("array<string>").alias("parts")),
            lambda acc, f: F.when(f.start >= acc.at, F.struct(f.end.alias("at"), F.concat(
                acc.parts, F.array(F.substring(piece, acc.at - part.start + 1, f.start - acc.at), F.lit(mark))).alias("parts"))).otherwise(
                F.struct(F.greatest(acc.at, f.end).alias("at"), acc.parts.alias("parts")))).parts, ""))

    parts = F.transform(_let(_groups(findings), lambda g: _with_carry(g, furthest)), masked)
    rest = F.substring(text, furthest(F.lit(0), findings) + 1, F.length(text))
    out = found.select("doc", findings.isNotNull().alias("changed"),
                       F.when(findings.isNotNull(), F.concat(F.array_join(parts, ""), rest)).otherwise(text).alias("text"))
    columns = {c: F.col("doc").getField(c) for c in docs.columns}
    if length_col in columns:
        kind = docs.schema[length_col].dataType
        columns[length_col] = F.when(F.col("changed"), F.length("text").cast(kind)).otherwise(columns[length_col])
    return out.select(*(c.alias(name) for name, c in (columns | {text_col: F.col("text")}).items()))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document. The session may name a ledger that later runs continue."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), ledger_path=spark.conf.get(LEDGER_SETTING, None))
