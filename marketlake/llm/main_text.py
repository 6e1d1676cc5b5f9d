"""Main text of web pages by site template removal.

One pass over the pages splits each into text blocks and hashes its element subtrees (sections, lists, tables
and other containers) with their place, the containers around them. Spark counts on how many different pages of a host,
and of each section of its paths, every subtree occurs at its place. Subtrees that recur on a good share of the pages
that have this place are deleted there: menus, notices and boxes that the site repeats, whatever they are called.

Elements that say what they are (navigation, adverts, reader comments and the like) are left out even when they occur
once. A name that only contains such a word, like ``has-sidebar``, raises a doubt: such an element is left out as well,
unless it holds the page's article or most of its text. Where a page marks its article, only text inside it counts, and
the article as a whole is never deleted, since one article can stand at several addresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import regex as re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marketlake.llm.url_filter import url_host, url_path
from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

LEAST_PAGES = 10
LEAST_SHARE = 0.05

SILENT = "script style noscript template svg math iframe object canvas video audio select textarea button title"
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?:svg|math)(?=[\s/>])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>
    |<({SILENT.replace(" ", "|")})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>[^>]*+)>
    |<[!?/][^>]*+>""",
    re.I | re.S | re.X,
)
NAMES = re.compile(r"""(?<![\w-])(?:(id)|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

CONTAINERS = frozenset(
    "article main section div aside nav header footer form ul ol dl table figure details blockquote fieldset dialog".split()
)
BLOCKS = CONTAINERS | frozenset(
    "html body p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre hr figcaption summary address center".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
ROOTS = frozenset(("article", "main"))
LEFT_OUT_TAGS = frozenset("nav aside footer menu dialog head".split())
FORMS = frozenset(("form", "fieldset"))
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
LEFT_OUT_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    sidebar aside complementary footer contentinfo masthead
    cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe signup login search
    comment comments disqus replies respond discussion
    share sharing social related recommended""".split()
)
LAYOUT_WORDS = frozenset("area articles bar box button buttons container form inner links list posts widget wrap wrapper".split())
TITLES = frozenset("h1 h2 h3 h4 h5 h6 a span dt".split())
KEPT, DOUBTED, OUT = range(3)
CLASSES = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _judge(tag: str, attributes: str, in_root: bool) -> int:
    """Whether an element says that it is not part of the main text.

    A class, id or role of listed words, with or without layout words, says so: ``comment-list`` does. One that has
    other words too, like ``no-sidebar``, only raises a doubt, and inside a marked article not even that. Ids of titles
    and of an article's sections are made from their wording and say nothing. Forms can hold a whole page.
    """
    if tag in LEFT_OUT_TAGS or (tag == "header" and not in_root):
        return OUT
    verdict = (OUT if in_root else DOUBTED) if tag in FORMS else KEPT
    if not attributes or tag in ("html", "body") or tag in ROOTS:
        return verdict
    names = [(bool(is_id), name) for is_id, *found in NAMES.findall(attributes) for name in "".join(found).lower().split()]
    titled = tag in TITLES or (in_root and (tag == "section" or (False, "section") in names))
    for is_id, name in names:
        words = set(name.replace("_", "-").split("-")) - {""}
        if words.isdisjoint(LEFT_OUT_NAMES) or (is_id and titled):
            continue
        if words <= LEFT_OUT_NAMES | LAYOUT_WORDS:
            return OUT
        if not in_root and not (is_id and tag == "section"):
            verdict = max(verdict, DOUBTED)
    return OUT if HIDDEN.search(attributes) else verdict


class _Element:
    """An open element: where its text began, whether it is left out or inside a marked article, its doubts and place."""

    __slots__ = ("tag", "start", "out", "root", "doubts", "place", "children")

    def __init__(self, tag: str, start: int, out: bool, root: bool, doubts: int, place: str):
        self.tag, self.start, self.out, self.root, self.doubts, self.place = tag, start, out, root, doubts, place
        self.children: dict[str, int] = {}

    def place_inside(self, tag: str, attributes: str) -> str:
        """The place of a new child: its tag and classes without digits, and how many such children came before it."""
        classes = "".join(CLASSES.search(attributes).groups("")) if "class" in attributes.lower() and CLASSES.search(attributes) else ""
        kind = tag + "." + "".join(c for c in classes if not c.isdigit())
        self.children[kind] = self.children.get(kind, 0) + 1
        return f"{xxh3_64_intdigest(self.place):x}/{kind}{self.children[kind]}"


def _least_doubted(blocks: list[tuple[str, bool, int, list]]) -> list[tuple[str, bool, int, list]]:
    """What is in the least doubted marked article, or else the least doubted blocks that make up half of the text."""
    roots = [block for block in blocks if block[1]]
    if roots:
        least = min(block[2] for block in roots)
        return [block for block in roots if block[2] == least]
    total, limit = sum(len(block[0]) for block in blocks), 0
    while 2 * sum(len(block[0]) for block in blocks if block[2] <= limit) < total:
        limit += 1
    return [block for block in blocks if block[2] <= limit]


def split_page(html: str | None) -> list[tuple[str, list[tuple[int, int]]]]:
    """Text blocks of a page in order, each with the subtrees around it: hashes of their place, and of place and text.

    Character references are decoded, white space inside a block becomes one space, and blocks without text
    are dropped. Elements that lack an end tag end with the element around them or with the next of their kind.
    """
    blocks: list[tuple[str, bool, int, list]] = []  # text, in a marked article, doubts, subtrees
    open_elements, inline = [_Element("", 0, False, False, 0, "")], []

    def end_block() -> None:
        text = " ".join("".join(inline).split())
        inline.clear()
        if text:
            blocks.append((text, open_elements[-1].root, open_elements[-1].doubts, []))

    def end_element() -> None:
        element = open_elements.pop()
        if element.tag in CONTAINERS and element.tag not in ROOTS and not element.out and element.start < len(blocks):
            inside = blocks[element.start :]
            place = xxh3_64_intdigest(element.place) - 2**63
            name = xxh3_64_intdigest("\n".join([element.place, *(block[0] for block in inside)])) - 2**63
            for block in inside:
                block[3].append((place, name))

    html, at = html or "", 0
    for found in MARKUP.finditer(html):
        if found.start() > at and not open_elements[-1].out:
            inline.append(unescape(html[at : found.start()]))
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag == "br":
            inline.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        if tag in BLOCKS:
            end_block()
        if found["close"]:
            if any(element.tag == tag for element in open_elements[1:]):
                end_block()
                while open_elements[-1].tag != tag:
                    end_element()
                end_element()
            continue
        last = open_elements[-1].tag
        if (last in ENDED_BY_NEXT and tag == last) or (last == "p" and tag in BLOCKS) or (last == "head" and tag not in HEAD_TAGS):
            end_element()
        if tag == "hr":
            continue
        around = open_elements[-1]
        verdict = _judge(tag, found["attributes"], around.root)
        out = around.out or verdict == OUT
        root = around.root or (tag in ROOTS and not out)
        if tag in CONTAINERS or out != around.out or verdict == DOUBTED:
            end_block()
            place = around.place if out else around.place_inside(tag, found["attributes"])
            open_elements.append(_Element(tag, len(blocks), out, root, around.doubts + (verdict == DOUBTED), place))
    if at < len(html) and not open_elements[-1].out:
        inline.append(unescape(html[at:]))
    end_block()
    while len(open_elements) > 1:
        end_element()
    return [(text, subtrees) for text, _, _, subtrees in _least_doubted(blocks)]


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` for every page; text is empty where nothing is left.

    A site is a host, or the pages of a host whose paths begin with the same folder. A subtree is template on a site
    when it stands at its place on at least ``least_pages`` pages with different texts, and these are at least
    ``least_share`` of the site's pages that have something at this place. Null pages are empty. Repeated rows
    each give their row.
    """
    ensure_shared_dir(pages.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree = pa.struct([("place", pa.int64()), ("subtree", pa.int64())])
        block = pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))])
        for batch in batches:
            pages = [split_page(html.as_py()) for html in batch["html"]]
            found = [[{"text": text, "subtrees": [name for _, name in names]} for text, names in page] for page in pages]
            places = [[{"place": place, "subtree": name} for place, name in {pair for _, names in page for pair in names}] for page in pages]
            kept = {name: batch[name] for name in ("page_id", "url", "host")}
            yield pa.record_batch(kept | {"blocks": pa.array(found, pa.list_(block)), "places": pa.array(places, pa.list_(subtree))})

    hosts = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", url_host(F.col("url")).alias("host"), "html")
    parsed = hosts.mapInArrow(
        split,
        "page_id long, url string, host string, blocks array<struct<text:string,subtrees:array<long>>>, places array<struct<place:long,subtree:long>>",
    )
    parsed = checkpointed(parsed.withColumn("row", F.monotonically_increasing_id()))

    folder = F.concat("host", F.lit("/"), F.regexp_extract(url_path(F.col("url")), "^/([^/]+)/", 1))
    seen = parsed.select("row", F.explode(F.array("host", folder)).alias("site"), F.xxhash64("blocks.text").alias("page"), F.explode("places").alias("at"))
    seen = seen.select("row", "site", "page", "at.place", "at.subtree")
    counts = seen.select("site", "place", "subtree", "page").distinct().groupBy("site", "place", "subtree").agg(F.count("*").alias("on_pages"))
    sizes = seen.select("site", "place", "page").distinct().groupBy("site", "place").agg(F.count("*").alias("place_pages"))
    template = counts.where(F.col("on_pages") >= least_pages).join(sizes, ["site", "place"])
    template = template.where(F.col("on_pages") >= least_share * F.col("place_pages"))
    removed = seen.join(template.select("site", "subtree"), ["site", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("removed"))
    removed = checkpointed(removed)  # its size is then known, and the texts are only shuffled if it is too large to broadcast

    gone = F.coalesce("removed", F.array().cast("array<long>"))
    left = F.filter("blocks", lambda block: ~F.arrays_overlap(block["subtrees"], gone))
    return (
        parsed.join(removed, "row", "left")
        .select("page_id", "url", F.array_join(F.transform(left, lambda block: block["text"]), " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
