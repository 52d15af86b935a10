"""Main text of web pages, by structure and by differencing with the nearest page.

Pages of a site share their frame. Each page is compared with the page of the
same host whose path is nearest to its own: their lines of text are aligned by
a longest common subsequence, and shared lines go. Copies of the page itself are
passed over in this, for they would take its text along with the frame. Elements
that never hold main text (menus, footers, adverts, forms) are left out beforehand.

Every page is compared. What the comparison leaves is its main text, together with the
shared lines that stand inside an `article` or `main` element: these are known to be
content, for real articles do repeat each other's paragraphs. So a title above its article
stays, and a frame around it goes. Where no other page tells what the frame is, the text is
that of the article, or all text if there is none.
The header of an article is part of it, as it holds the title; that of a page is not.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from math import isqrt
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatreg.session import checkpoint_root, new_work_dir, staged

#: How many pages before and after a page, by path, may be compared with it.
REACH = 4
#: Share of a page's text from which a page that holds it too is a copy.
COPY = 0.8
#: Pages compared by one call.
BLOCK = 256

#: Elements whose content is never main text, and words that mark such elements in class, id or role.
OUTSIDE = {"aside", "button", "footer", "form", "head", "iframe", "nav", "noscript", "script", "select", "style", "svg", "template", "textarea"}
MARKS = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disclaimer|footer|masthead|menu|nav|navigation|navbar|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget")
#: Words that stand beside those in names and change nothing: `comment-list` holds comments, but `share-price` no share buttons.
HOLDERS = set("area articles bar block bottom box button buttons container content form global icons inner left links list main message page posts primary right secondary section signup site slot top unit wrap wrapper".split())
#: Elements that a head may hold; any other ends it.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
ANCHORS = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Start tags that end an open paragraph, and for elements whose end tag may be left out, what their start ends and how far out that reaches.
BLOCKS = set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
CELLS = {"button", "caption", "object", "table", "td", "template", "th"}
LISTS = CELLS | {"article", "aside", "dl", "main", "menu", "nav", "ol", "section", "ul"}
ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, LISTS),
    "dd": ({"dt", "dd"}, LISTS),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}


@lru_cache(maxsize=10_000)
def marked(names: str) -> bool:
    """Whether one of these names says as a whole that its element is no main text."""
    for name in names.lower().split():
        words = [word for word in re.split("[^a-z]+", name) if word and word not in HOLDERS]
        if words and all(map(MARKS.fullmatch, words)):
            return True
    return False


class Lines(HTMLParser):
    """The text blocks of a page in order; those inside an article are anchored."""

    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, bool]] = []
        self.block: list[str] = []
        #: open elements, and the place among them of the one that is left out
        self.open: list[str] = []
        self.held: Counter[str] = Counter()
        self.outside: int | None = None
        self.anchors = 0

    def end_block(self) -> None:
        if line := " ".join("".join(self.block).split()):
            self.lines.append((line, self.anchors > 0))
        self.block = []

    def close_from(self, place: int) -> None:
        """End the open element at this place and all inside it."""
        self.held.subtract(self.open[place:])
        del self.open[place:]
        if self.outside is not None and place <= self.outside:
            self.outside = None

    def close_unended(self, tags: set[str], bounds: set[str]) -> None:
        """End the innermost open element of these tags, unless one of `bounds` stands between."""
        for place in range(len(self.open) - 1, -1, -1) if any(self.held[tag] for tag in tags) else ():
            if self.open[place] in tags:
                return self.close_from(place)
            if self.open[place] in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1:] == ["head"] and tag not in HEAD:
            self.close_unended({"head"}, set())
        if tag in ENDS:
            self.close_unended(*ENDS[tag])
        if tag in BLOCKS:
            self.close_unended({"p"}, LISTS | BLOCKS - {"p"})
        if tag not in EMPTY:
            self.open.append(tag)
            self.held[tag] += 1
        if self.outside is not None:
            return
        if tag == "br":
            self.block.append(" ")
        if tag not in INLINE:
            self.end_block()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag not in EMPTY and tag not in ("html", "body") and (tag in OUTSIDE or tag == "header" and not self.anchors or names and marked(names)):
            self.outside = len(self.open) - 1
        self.anchors += tag in ANCHORS and self.outside is None

    def handle_endtag(self, tag: str) -> None:
        left_out = self.outside
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i] == tag), None) if self.held[tag] else None
        if place is not None and tag in INLINE:
            # what was opened inside it may go on beyond its end
            del self.open[place]
            self.held[tag] -= 1
            if left_out is not None and place <= left_out:
                self.outside = left_out - 1 if place < left_out else None
        elif place is not None:
            self.close_from(place)
        if self.outside is not None or place is not None and place == left_out:
            return
        if tag not in INLINE:
            self.end_block()
        self.anchors -= tag in ANCHORS and self.anchors > 0

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and data.strip():
            self.close_unended({"head"}, set())
        if self.outside is None:
            self.block.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """Each line of text outside menus and the like, and whether an article holds it."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_block()
    return page.lines


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Positions in `a` of a longest common subsequence with `b`.

    A row of bits for each line of `a` says at which lines of `b` the subsequence
    so far grows by none. Rows are made anew from every n-th one on the way back,
    so long pages take little memory, however often their lines repeat.
    """
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    every = (1 << len(b)) - 1

    @lru_cache(maxsize=64)
    def bits(line: int) -> int:
        held = np.zeros(len(b), np.uint8)
        held[places[line]] = 1
        return int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")

    def rows(row: int, lines: list[int]) -> Iterator[int]:
        yield row
        for line in lines:
            if line in places:
                equal = row & bits(line)
                row = (row + equal | row - equal) & every
            yield row

    step = isqrt(len(a)) + 1
    kept = [row for i, row in enumerate(rows(every, a)) if i % step == 0]
    found, left = set(), every
    for part in reversed(range(len(kept))):
        some = list(rows(kept[part], a[part * step : (part + 1) * step]))
        for i in reversed(range(len(some) - 1)):
            grown = ~some[i + 1] & left
            if grown.bit_count() > (~some[i] & left).bit_count():
                found.add(part * step + i)
                left = (1 << grown.bit_length() - 1) - 1
    return found


def own_lines(page: dict, others: list[dict]) -> set[int] | None:
    """The places of the page's lines that its nearest page doesn't share.

    Pages that share nothing tell nothing of the frame, and copies are
    passed over. None if no other page is left.
    """
    near = sorted(others, key=lambda x: (-len(commonprefix([x["path"], page["path"]])), abs(x["place"] - page["place"]), x["place"]))
    for other in near:
        shared = common_lines(page["marks"], other["marks"])
        if 0 < sum(page["sizes"][i] for i in shared) < COPY * sum(page["sizes"]):
            return set(range(len(page["marks"]))) - shared
    return None


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each page with its text by structure alone, and what the comparison needs: a number and length for each line, and whether an article holds it.

    Its lines are there, too, unless all of them are inside an article, for then the text has them all.
    """

    def read(html: str | None) -> tuple:
        found = page_lines(html or "")
        lines, inside = [line for line, _ in found], [held for _, held in found]
        marks = np.frombuffer(b"".join(blake2b(line.encode(), digest_size=8).digest() for line in lines), np.int64)
        content = blake2b(marks.tobytes(), digest_size=16, key=blake2b(bytes(inside)).digest()).digest()
        text = " ".join(line for line, held in found if held or not any(inside))
        return text, None if all(inside) else lines, marks, [len(line) for line in lines], inside, content

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary()]
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = zip(*(read(value.as_py()) for value in part.column("html")), strict=True)
                made = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *made], ["page_id", "url", "host", "path", "text", "lines", "marks", "sizes", "inside", "content"])

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, host string, path string, text string, lines array<string>, marks array<long>, sizes array<int>, inside array<boolean>, content binary"
    return pages.select("page_id", "url", "host", "path", "html").mapInArrow(parse, schema)


def in_order(pages: DataFrame, *order: str) -> DataFrame:
    """The rows with their place in this order, from 0; no task sees more than its part of them."""
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    rows = pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # one row for each partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("place", F.col("before") + row).drop("part", "before", "at")


def compared_pages(stored: DataFrame) -> DataFrame:
    """host, content and the places of the lines to keep, for the pages whose text by structure the comparison changes; copies on a host are one row."""

    def compare(block: pa.Table) -> pa.Table:
        rows, found = block.sort_by("place").to_pylist(), []
        for i, page in enumerate(rows):
            if page["place"] // BLOCK != page["block"]:
                continue
            own = own_lines(page, [x for x in rows[max(0, i - REACH) : i] + rows[i + 1 : i + 1 + REACH] if x["host"] == page["host"]])
            inside = page["inside"]
            kept = [k for k, held in enumerate(inside) if held or own is not None and k in own]
            if own is not None and kept != [k for k, held in enumerate(inside) if held or not any(inside)]:
                found.append({"host": page["host"], "content": page["content"], "kept": kept})
        return pa.Table.from_pylist(found, pa.schema([("host", pa.string()), ("content", pa.binary()), ("kept", pa.list_(pa.int32()))]))

    pages = stored.groupBy("host", "content").agg(F.min("path").alias("path"), *[F.first(c).alias(c) for c in ("marks", "sizes", "inside")])
    # the pages next to a block go to it too
    blocks = F.array_distinct(F.transform(F.array(*map(F.lit, (-REACH, 0, REACH))), lambda x: F.floor((F.col("place") + x) / BLOCK)))
    placed = in_order(pages, "host", "path", "content").withColumn("block", F.explode(blocks))
    return placed.groupBy("block").applyInArrow(compare, "host string, content binary, kept array<int>")


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row for each page: page_id, url, text and n_chars.

    A null page gives an empty text. Pages without a URL count as one host.
    A page is compared with the nearest of the four different pages before and after it in
    the order of their paths. Where these are all copies of it, or there are none, its
    article stays, or all its text if it has none. Equal pages of a host have equal texts. Other columns are not read.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    address = "^[^:]*://([^/?#]*)([^?#]*)"
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    part = lambda i: F.regexp_extract(F.coalesce("url", F.lit("")), address, i)
    folder = f"{new_work_dir(spark, 'pages')}/parsed"
    parsed_pages(named.select("page_id", "url", F.lower(part(1)).alias("host"), part(2).alias("path"), "html")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # small where articles have the say, so that texts then need no shuffle
    changed = staged(compared_pages(stored), "changed-pages")
    chosen = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), " ")
    texts = stored.join(changed, ["host", "content"], "left").select("page_id", "url", F.when(F.isnull("kept"), F.col("text")).otherwise(chosen).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
