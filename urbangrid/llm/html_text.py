"""Main text of web pages, by comparing each page with the nearest page of its host.

Method: nearest-URL page differencing. Pages of a host are sorted by path and query, copies
counting as one; each is paired with the neighbour whose path has more in common with its own. The text lines of both are
aligned by their longest common subsequence, and shared lines are deleted: they belong to
the site, not to the page. Where nearly all lines of a list or of a class of elements are shared
on a host, the rest of its lines goes too, so a menu is deleted with the entries that change.

Mark-up settles what it can first. Text in an article or main element is the page's own,
also where a neighbour quotes or repeats it, and text in menus, footers, adverts and the
like never is, even if it changes from page to page. Differencing decides about pages
without such an element. Only hashes of lines are sorted and compared; page texts stay in place.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbangrid.session import ensure_local_checkpoint_dir, scratch_path

#: Elements whose content is never text.
HIDDEN = "script|style|noscript|template|iframe|svg|canvas|object|textarea|select|title"
#: Elements that hold the site's text rather than the page's.
SITE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
#: Whole class, id and role names of such elements.
SITE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
                       "menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor "
                       "sponsored subscribe complementary contentinfo".split())
OWN_TAGS = frozenset(("article", "main"))
#: Elements that never belong to the site as a whole, whatever their class says.
PAGE_TAGS = OWN_TAGS | {"html", "body"}
LISTS = frozenset("ul ol dl table".split())
#: Open elements that end where another begins; their closing tags may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}} | {x: {"td", "th", "tr", "thead", "tbody"} for x in ("tbody", "tfoot")}
#: Elements that stand inside a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>", re.S | re.I)
#: Query parameters that tell where a visitor came from; they do not lead to another page.
TRACKING = r"(?<=[?&])(?:utm_[^=&]*|fbclid|gclid|msclkid)(?:=[^&]*)?(?:&|$)"

MARKS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

SITE, OPEN, OWN = 0, 1, 2
BOX_COUNT = pa.struct([("box", pa.int64()), ("lines", pa.int64()), ("shared", pa.int64())])


#: A box counts as the site's if so much of its lines is shared, over at least so many pages of the host.
SHARED_IN_BOX, PAGES_OF_BOX = 0.8, 3


def boxed_lines(page: str) -> list[tuple[int, str, int]]:
    """Lines of text of a page: whether each is the site's, the page's own, or open; the text; and its box.

    The box is a hash that names the lists and classes of elements around the line, 0 without any.
    """
    lines: list[tuple[int, str, int]] = []
    pieces: list[str] = []
    stack = [("", OPEN, 0)]  # open elements, each with what holds inside; inline ones only within the site's text
    opened: dict[str, int] = {}
    at = 0

    def flush():
        line = " ".join(html.unescape("".join(pieces)).split())
        if line:
            lines.append((stack[-1][1], line, stack[-1][2]))
        pieces.clear()

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    for m in TOKEN.finditer(page):
        pieces.append(page[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        inline = tag in INLINE
        if not inline:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if m[2]:
            if opened.get(tag):
                flush()
                while close() != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if not inline:
            ended = ENDED_BY.get(tag, ())
            while stack[-1][0] in ("p", "head") or stack[-1][0] in ended:
                close()
        _, kind, box = stack[-1]
        names = [(k.lower(), v.strip("\"'").lower()) for k, v in MARKS.findall(m[4])] if m[4] else ()
        if kind != SITE:
            if tag in OWN_TAGS:
                kind = OWN
            elif tag in SITE_TAGS and not (tag == "header" and kind == OWN) or tag not in PAGE_TAGS and any(
                    not SITE_WORDS.isdisjoint(v.split()) for _, v in names):
                kind = SITE
        if inline and kind != SITE:
            continue
        if inline:
            flush()
        classes = "".join(v for k, v in names if k == "class")
        if kind == OPEN and tag not in PAGE_TAGS and (classes or tag in LISTS):
            box = xxhash.xxh64_intdigest(f"{box} {tag} {classes}") >> 1
        stack.append((tag, kind, box))
        opened[tag] = opened.get(tag, 0) + 1
    pieces.append(page[at:])
    flush()
    return lines


def text_lines(page: str) -> list[tuple[int, str]]:
    """Lines of text of a page, each with whether it is the site's, the page's own, or open."""
    return [(kind, line) for kind, line, _ in boxed_lines(page)]


def common_subsequence(a: list[int], b: list[int]) -> list[int]:
    """Places in `a` of a longest common subsequence of both lists."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    both = set(a[head:]) & set(b[head:])
    left = [i for i in range(head, len(a)) if a[i] in both]
    right = [x for x in b[head:] if x in both]
    where: dict[int, int] = {}
    for j, x in enumerate(right):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(right)) - 1
    rows, row = [], full  # bit j of a row is 0 where the length grows at place j
    for i in left:
        rows.append(row)
        hit = row & where[a[i]]
        row = ((row + hit) | (row - hit)) & full
    out, j = [], len(right)
    for k in range(len(left) - 1, -1, -1):
        # The line belongs to the sequence if without it the length up to j would be smaller.
        below = (1 << j) - 1
        if (~row & below).bit_count() > (~rows[k] & below).bit_count():
            out.append(left[k])
            j = (where[a[left[k]]] & below).bit_length() - 1
        row = rows[k]
    return list(range(head)) + out[::-1]


def _hash_lines(batches):
    """Host, path, line hashes and their boxes of each page."""
    for batch in batches:
        pages = [boxed_lines(page or "") for page in batch.column(2).to_pylist()]
        lines = [[xxhash.xxh64_intdigest(x) >> 1 for _, x, _ in page] for page in pages]
        boxes = [[box if kind == OPEN else 0 for kind, _, box in page] for page in pages]
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(x, pa.list_(pa.int64())) for x in (lines, boxes))],
                              names=["host", "path", "lines", "boxes"])


def _shared(batches):
    """Hashes of the lines that each page shares with its nearer neighbour, and lines and shared lines of its boxes."""
    def common_start(a, b):
        n = 0
        for x, y in zip(a, b or ""):
            if x != y:
                break
            n += 1
        return n if b is not None else -1

    for batch in batches:
        out, counts = [], []
        for r in batch.to_pylist():
            before, after = common_start(r["path"], r["path_before"]), common_start(r["path"], r["path_after"])
            other = r["lines_before"] if before >= after else r["lines_after"]
            mine = r["lines"]
            places = common_subsequence(mine, other) if other else []
            out.append([mine[i] for i in places])
            common = Counter(r["boxes"][i] for i in places)
            counts.append([{"box": box, "lines": n, "shared": common[box]} for box, n in Counter(r["boxes"]).items() if box])
        yield pa.record_batch([batch.column("host"), batch.column("copies"), pa.array(out, pa.list_(pa.int64())),
                               pa.array(counts, pa.list_(BOX_COUNT))], names=["host", "copies", "shared", "counts"])


def _with_address(pages: DataFrame) -> DataFrame:
    """Add host and path: the URL without scheme, fragment, closing slash and file ending; the query stays as the last part."""
    rest = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|#.*$", "")
    rest = F.regexp_replace(F.regexp_replace(rest, TRACKING, ""), "[?&]+$", "")
    return pages.withColumn("rest", rest).select(
        *pages.columns, F.lower(F.regexp_extract("rest", "^[^/?]*", 0)).alias("host"),
        F.regexp_replace(F.regexp_replace("rest", "^[^/?]*/?", ""), r"^([^?]*?)(?:\.html?)?/?(\?.*)?$", "$1$2").alias("path"))


def shared_lines(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``host``, ``path`` and ``shared``: hashes of the lines shared with the nearest page of the host;
    and ``host`` and ``site``: the boxes of the host whose lines are the site's.

    Takes host, path and html. Pages of a host with the same lines are folded into one, so that
    each is compared with the nearest page that differs. Pages are sorted in ranges; the last page of each range also
    stands before the next range and the first after the one before, so ranges cut no pair.
    """
    lines = pages.select("host", "path", "html").mapInArrow(_hash_lines, "host string, path string, lines array<long>, boxes array<long>")
    found = F.min(F.struct("lines", "boxes")).alias("page")
    addresses = lines.groupBy("host", "path").agg(found).select("host", "path", "page.*").where(F.size("lines") > 0).withColumn(
        "copies", F.xxhash64("lines")).checkpoint()
    one = addresses.groupBy("host", "copies").agg(F.min("path").alias("path"), found).select("host", "copies", "path", "page.*")
    ranged = one.repartitionByRange("host", "path").withColumn("range", F.spark_partition_id()).checkpoint()
    place = F.struct("host", "path")
    ends = ranged.groupBy("range").agg(F.min_by(F.struct(*one.columns), place).alias("first"),
                                       F.max_by(F.struct(*one.columns), place).alias("last"))
    order = Window.orderBy("range")  # one row per range
    ends = ends.select(F.lead("range").over(order).alias("next"), F.lag("range").over(order).alias("previous"), "first", "last")
    guests = ends.select(F.col("next").alias("range"), "last.*").unionByName(
        ends.select(F.col("previous").alias("range"), "first.*")).where("range is not null")
    rows = ranged.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    near = Window.partitionBy("range").orderBy("host", "path")
    columns = []
    for name, at in (("before", F.lag), ("after", F.lead)):
        same = at("host").over(near) == F.col("host")
        columns += [F.when(same, at(c).over(near)).alias(f"{c}_{name}") for c in ("path", "lines")]
    compared = rows.select("*", *columns).where("not guest").drop("guest", "range").mapInArrow(
        _shared, "host string, copies long, shared array<long>, counts array<struct<box:long,lines:long,shared:long>>").checkpoint()
    shared = addresses.select("host", "path", "copies").join(compared.where(F.size("shared") > 0), ["host", "copies"])
    site = compared.select("host", F.inline("counts")).groupBy("host", "box").agg(
        (F.sum("shared") / F.sum("lines")).alias("share"), F.count("*").alias("pages"))
    site = site.where((F.col("share") >= SHARED_IN_BOX) & (F.col("pages") >= PAGES_OF_BOX))
    return shared.select("host", "path", "shared"), site.groupBy("host").agg(F.collect_list("box").alias("site"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The text is the page's own lines in order, joined by line feeds, with character references
    decoded and white space inside a line turned into one space; it is empty if there is none.
    A page with an article or main element keeps the text of those; others keep what the
    mark-up does not assign to the site and the nearest page does not share. Null html is
    empty; pages without a URL count as one host; repeated rows stay.
    """
    spark = pages.sparkSession
    ensure_local_checkpoint_dir(spark)
    pages = _with_address(pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html")))
    # Only pages without an element of their own need the answer. It is written, so that its size decides the joins.
    kept = scratch_path(spark, "shared-lines")
    open_pages = pages.where(~F.coalesce(F.col("html"), F.lit("")).rlike("(?i)<(article|main)[\\s>]")).select("host", "path").distinct()
    shared, site = shared_lines(pages)
    shared.join(open_pages, ["host", "path"], "left_semi").write.parquet(f"{kept}/lines")
    site.write.parquet(f"{kept}/boxes")
    joined = pages.join(spark.read.parquet(f"{kept}/lines"), ["host", "path"], "left").join(
        spark.read.parquet(f"{kept}/boxes"), "host", "left").select("page_id", "url", "html", "shared", "site")

    def run(batches):
        for batch in batches:
            texts = []
            for page, shared, site in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                lines = boxed_lines(page or "")
                best = OWN if any(k == OWN for k, _, _ in lines) else OPEN
                gone, boxes = (set(shared or ()), set(site or ())) if best == OPEN else ((), ())
                texts.append("\n".join(x for k, x, box in lines if k == best and box not in boxes and not (
                    gone and xxhash.xxh64_intdigest(x) >> 1 in gone)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(np.fromiter(map(len, texts), np.int64))], names=["page_id", "url", "text", "n_chars"])

    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
