"""Main text of web pages through a site style tree.

Pages of one host share a layout.  Merging their element trees gives, for every
style node (a path of tags and classes), the texts that pages put there.  A node
whose text hardly differs from page to page has low entropy, so it is no content
of any one page.  Branches of such nodes go, and so do those whose tag or whole
class name says menu, header, footer, sidebar, notice, advert, form or comment.
Such a name doesn't remove the article or main element, on it or around it.

Equal pages of a host count once, so copies of an article don't make it look
like layout.  Node counts are summed before and after the shuffle; a page meets
only its host's few low nodes, never other pages.  The pages of every host are
spread over ``SPREAD`` join keys, so one large host doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages of a host with a node from which its entropy is trusted.
MIN_PAGES = 8
#: Entropy of a node's texts, relative to all different, below which it is layout.
MIN_IMPORTANCE = 0.2
#: Join keys over which the pages of a host are spread.
SPREAD = 64

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style noscript template iframe object svg math canvas audio video".split())
LAYOUT_TAGS = frozenset("nav footer aside form button select textarea menu dialog".split())
LAYOUT_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter notice
    notification pagination popup promo related replies respond search share sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
MAIN = frozenset(("article", "main"))
#: What becomes of an element's text: kept, kept though layout surrounds its article, or dropped.
KEPT, SURROUNDED, LAYOUT, UNSEEN = range(4)
#: Open elements that the start of another one ends, besides a paragraph.
ENDS = {"li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tr": {"td", "th", "tr"}}


class _Page(HTMLParser):
    """Text blocks of a page, each with its style path, and whether it lies in the main element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool]] = []
        self._open: list[tuple[str, str, int, bool]] = []  # tag, path, state, main
        self._text: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            _, path, state, main = self._block()
            self.blocks.append((path, text, main and state == KEPT))

    def _block(self) -> tuple[str, str, int, bool]:
        return next((x for x in reversed(self._open) if x[0] not in INLINE), ("", "", KEPT, False))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._flush()
        if tag in VOID:
            return
        if tag not in INLINE:
            while (last := self._block()[0]) == "p" or last in ENDS.get(tag, ()):
                self._close(last)
        _, path, state, main = self._open[-1] if self._open else ("", "", KEPT, False)
        values = dict(attrs)
        names = set(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().split())
        before = state
        if tag in HIDDEN or state == UNSEEN:
            state = UNSEEN
        elif tag in MAIN and not main:
            state = SURROUNDED if state == LAYOUT else state
        elif tag in LAYOUT_TAGS or tag == "header" and not main or (
                tag not in ("html", "body") and names & (LAYOUT_NAMES - {"header"} if main else LAYOUT_NAMES)):
            state = LAYOUT
        if state != before:
            self._flush()
        if tag not in INLINE:
            path = f"{path}/{tag}.{values.get('class') or ''}"
        self._open.append((tag, path, state, main or tag in MAIN))

    def _close(self, tag: str) -> None:
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open or self._open[-1][2] < LAYOUT:
            self._text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """Style path and text of each block that isn't layout by name, in page order.

    If the page has an ``article`` or ``main`` element with text, only blocks inside
    count.  One that stands in layout counts as any other block, as it may be a teaser.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page._flush()
    main = [(p, t) for p, t, inside in page.blocks if inside]
    return main or [(p, t) for p, t, _ in page.blocks]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = []
        for html in batch.column("html").to_pylist():
            by_path: dict[str, list[str]] = {}
            for path, text in page_blocks(html):
                by_path.setdefault(path, []).append(text)
            nodes.append([{"path": p, "text": " ".join(t)} for p, t in by_path.items()])
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
        yield pa.record_batch([batch.column("host"), pa.array(nodes, kind)], names=["host", "nodes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, low in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist()):
            low = set(low or ())
            texts.append(" ".join(t for p, t in page_blocks(html) if p not in low))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                              names=["page_id", "url", "text"])


def low_importance_nodes(pages: DataFrame) -> DataFrame:
    """``host, low``: the style paths of each host whose text hardly differs between its pages."""
    nodes = (pages.select("host", "html").mapInArrow(_nodes, "host string, nodes array<struct<path:string,text:string>>")
             .select("host", F.transform("nodes", lambda n: F.struct(
                 n["path"].alias("path"), F.xxhash64(n["text"]).alias("text"))).alias("nodes")).distinct())
    texts = (nodes.select("host", F.explode("nodes").alias("node"))
             .groupBy("host", "node.path", "node.text").agg(F.count(F.lit(1)).alias("n")))
    entropy = texts.groupBy("host", "path").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats")).filter(F.col("pages") >= MIN_PAGES)
    importance = 1 - F.col("repeats") / F.col("pages") / F.log("pages")
    return entropy.filter(importance < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("low"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its main text, blocks joined by one space.

    Character references are decoded and white space inside a block is one
    space.  Null, empty and text-free pages have an empty text.  Pages without a
    host are judged by tags and classes alone.  Repeated rows are kept.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/:?#]+)", 1)
    hosted = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    low = low_importance_nodes(hosted.filter("host IS NOT NULL"))
    kind = pages.schema["page_id"].dataType.simpleString()
    spread = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
    parts = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (spread.join(parts, ["host", "part"], "left").select("page_id", "url", "html", "low")
            .mapInArrow(_extract, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page with its length."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
