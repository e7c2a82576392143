"""Extract the main text of web pages; site templates are found by subtrees that recur on a host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradesentry.llm.helpers import importable_on_workers, written

#: Elements that hold no text of the page.
SKIPPED = frozenset(
    "script style head title noscript template svg annotation annotation-xml iframe object canvas audio video "
    "select option button textarea input label dialog nav footer aside menu".split()
)
#: Elements whose text is a block of its own.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption address summary".split())
CONTAINERS = frozenset(
    "html body div section article main header ul ol dl table thead tbody tfoot tr figure details "
    "center fieldset form hgroup search".split()
)
#: An open element of the first kind ends where one of the second kind starts.
CLOSED_BY = {
    "p": TEXT_BLOCKS | CONTAINERS | frozenset("aside dialog footer menu nav".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
} | {h: frozenset(["h1", "h2", "h3", "h4", "h5", "h6"]) for h in ("h1", "h2", "h3", "h4", "h5", "h6")}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a table, which make no sense alone; in an article only whole tables can be templates.
TABLE_PARTS = frozenset("thead tbody tfoot tr".split())
#: Containers inside each other that can be templates of their own; deeper ones are part of theirs.
DEPTH = 100
#: Names of a container's class, id or role that mark it as no part of the article.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promoted "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup "
    "share sharing social sidebar complementary widget widgets related recommended trending "
    "comment comments reply replies disqus respond breadcrumb breadcrumbs pagination pager "
    "menu menus nav navbar navigation toolbar footer contentinfo header masthead search login copyright".split()
)
#: What such names may be joined with: share-buttons, but not related-work.
LAYOUT = frozenset(
    "area articles bar block bottom box button buttons container inner left links list outer panel "
    "posts right section top wrap wrapper".split()
)
#: Names such as has-sidebar tell of something beside the container's own content.
BESIDE = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
ARTICLE = frozenset(["article", "main"])
#: What surrounds text outside all elements; see ``Page.open``.
TOP = ("", False, False, (), ())


class Page(HTMLParser):
    """The text blocks of a page with, for each, the subtrees around it that a template may hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, whether it is left out, whether in an article, and the numbers of
        #: the subtrees and of the labelled containers that its text belongs to.
        self.open: list[tuple[str, bool, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.subtrees: list[list[str]] = []
        self.labelled = 0
        #: Text, whether it is a main heading, and the last three of its element.
        self.blocks: list[tuple[str, bool, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            tag, _, article, around, labels = next((e for e in reversed(self.open) if not e[1]), TOP)
            for number in around:
                self.subtrees[number].append(text)
            self.blocks.append((text, tag == "h1", article, around, labels))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_data(" " if tag in ("br", "hr", "img") else "")
            return
        if tag not in TEXT_BLOCKS and tag not in CONTAINERS and tag not in SKIPPED:
            return
        parent, left_out, *rest = self.open[-1] if self.open else TOP
        if left_out:
            self.open.append((tag, True, *rest))
            return
        if tag not in SKIPPED or parent not in TEXT_BLOCKS or tag in CLOSED_BY.get(parent, ()):
            self.end_block()
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        _, _, article, around, labels = self.open[-1] if self.open else TOP
        values = {name: value or "" for name, value in attrs}
        container = tag in CONTAINERS and tag not in ("html", "body", "main")
        if tag in SKIPPED or container and "hidden" in values:
            self.open.append((tag, True, article, around, labels))
            return
        names = " ".join(values.get(a, "") for a in ("class", "id", "role")).lower()
        if container and len(labels) < DEPTH and (tag == "form" or is_furniture(tag, names, article)):
            self.labelled += 1
            around, labels = (), (*labels, self.labelled)
        subtree = tag in CONTAINERS and tag not in (*ARTICLE, *TABLE_PARTS, "html", "body")
        if subtree and len(around) < DEPTH:
            around = (*around, len(self.subtrees))
            self.subtrees.append([f"{tag}.{'.'.join(re.split('[^a-z]+', names))}"])
        self.open.append((tag, False, article or tag in ARTICLE, around, labels))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if not self.open[depth][1]:
                    self.end_block()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def is_furniture(tag: str, names: str, article: bool) -> bool:
    """Whether a container is labelled as no part of the article; an article has a header of its own."""
    if tag == "header" and not article:
        return True
    furniture = FURNITURE - {"header"} if article else FURNITURE
    for name in BESIDE.sub(" ", names).split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if not words.isdisjoint(furniture) and words <= furniture | LAYOUT:
            return True
    return False


def page_blocks(html: str | None) -> list[tuple[str, list[int], bool]]:
    """All blocks of the page: text, hashes of the subtrees around it, whether it may be main text.

    Main text is in the article, if the page marks one, and in no container labelled as
    something else, unless that holds the main heading or half of the text.
    """
    if not html:
        return []
    page = Page(html)
    marked = any(article for _, _, article, _, _ in page.blocks)
    inside = [block for block in page.blocks if block[2] or not marked]
    total = sum(len(text) for text, *_ in inside)
    held = [0] * (page.labelled + 1)
    for text, heading, _, _, labels in inside:
        for label in labels:
            held[label] += total if heading else len(text)
    hashes = [xxh64_intdigest("\n".join(parts)) - 2**63 for parts in page.subtrees]
    return [
        (
            text,
            [hashes[i] for i in around],
            (article or not marked) and all(2 * held[label] >= total for label in labels),
        )
        for text, _, article, around, labels in page.blocks
    ]


def extract_main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """The main text of every page: (page_id, url, text), one row per input row.

    Left out are elements that never hold the article (menus, scripts, footers, ...) and site
    templates: containers with equal content on ``min_pages`` or more different pages of a host,
    and on at least ``min_share`` of them. Of the rest, what ``page_blocks`` finds to be no main
    text is left out. Single headings and paragraphs are never taken for a template, so passages
    that many articles quote stay. Pages with equal main text count once.

    White space in a block becomes one space, blocks are joined by an empty line. A null or
    empty page, or one without an article, has an empty text. Pages whose url has no host
    share no templates.
    """
    importable_on_workers(pages.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [page_blocks(html.as_py()) for html in part.column(2)]
                yield pa.record_batch(
                    {
                        "page_id": part.column(0),
                        "url": part.column(1),
                        "blocks": pa.array([[t for t, _, _ in f] for f in found], pa.list_(pa.string())),
                        "around": pa.array([[a for _, a, _ in f] for f in found], pa.list_(pa.list_(pa.int64()))),
                        "main": pa.array([[m for _, _, m in f] for f in found], pa.list_(pa.bool_())),
                    }
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        parse, f"page_id {kind}, url string, blocks array<string>, around array<array<long>>, main array<boolean>"
    )
    parsed = written(
        parsed.withColumn("row", F.monotonically_increasing_id())
        .withColumn("host", F.lower(F.try_parse_url("url", F.lit("HOST"))))
        .withColumn("inside", F.array_distinct(F.flatten("around")))
        .withColumn("in_main", F.array_distinct(F.flatten(F.filter("around", lambda _, i: F.col("main")[i])))),
        "parsed-pages",
    )
    in_subtrees = F.size("in_main") > 0
    main_blocks = F.filter("blocks", lambda _, i: F.col("main")[i])
    hosted = parsed.where(F.col("host").isNotNull())
    content = F.xxhash64(main_blocks).alias("content")
    sizes = hosted.select("host", content).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    templates = (
        hosted.select("host", content, F.explode("inside").alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= min_pages)
        .join(sizes, "host")
        .where(F.col("count") >= F.col("pages") * min_share)
        .select("host", "subtree")
    )
    recurring = (
        hosted.select("row", "host", F.explode("in_main").alias("subtree"))
        .join(templates, ["host", "subtree"])
        .groupBy("row")
        .agg(F.collect_set("subtree").alias("recurring"))
    )
    kept = F.transform(
        F.filter(
            F.arrays_zip("blocks", "around", "main"),
            lambda b: b["main"] & ~F.coalesce(F.arrays_overlap(b["around"], "recurring"), F.lit(False)),
        ),
        lambda b: b["blocks"],
    )
    with_subtrees = parsed.where(in_subtrees).join(recurring, "row", "left")
    return (
        parsed.where(~in_subtrees)
        .select("page_id", "url", main_blocks.alias("blocks"))
        .union(with_subtrees.select("page_id", "url", kept))
        .select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
    )
