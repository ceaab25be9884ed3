"""Main text of web pages, by a template deduced from the pages of each host.

Every element is a token in its context: its name, class, id and role, and
those of the elements around it.  Tokens that occur equally often on every
page of a host form an equivalence class; classes whose tokens keep one order
on all pages make up the host's template, nested like the elements.  What the
template leaves open are its slots, and the innermost element whose slots hold
nearly all text that differs between pages holds the article.

Pages that mark their article by an element of that name need no template.
Menus, headers, notices and the like inside are told by the names of their elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.columns import add_columns
from salesstar.llm.url_filter import host_and_path
from salesstar.session import checkpoint_root

# Attributes; only quotes after "=" open a value that may hold ">".  Nothing is read twice.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Comments, elements whose content is no markup, and tags.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)(?![^\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)([a-z][a-z0-9:-]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html head body main article section div nav header footer aside form dialog menu table ul ol dl "
                       "details figure fieldset title button".split())
IN_HEAD = frozenset("head title meta link base".split())  # any other element ends the head
NOT_AROUND_MAIN = frozenset("nav header footer aside article".split())  # a main element ends those left open
SKIPPED = frozenset("head title nav header footer aside form dialog menu button".split())
LAYOUT = frozenset("article main h1 header footer".split())  # elements of a whole page, not of a form or menu
NEVER_SKIPPED = frozenset(("", "html", "body", "main", "article"))  # whatever their names
# Words of class, id and role values that mark what is not the article.
SKIPPED_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                          "cookie cookies copyright disclaimer disqus footer header masthead menu modal nav navbar "
                          "navigation newsletter notice notices pagination popup promo related replies reply share "
                          "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
NEARLY_ALL = 0.9
FEW_HOSTS = 100_000  # templates that every task can hold: up to some 10 MB
TOKEN = pa.struct([("place", pa.int64()), ("parent", pa.int64()), ("n", pa.int32()), ("first", pa.int32()),
                   ("text", pa.int64()), ("size", pa.int64())])


@dataclass(eq=False, slots=True)
class Element:
    name: str
    names: str
    parent: Element | None
    place: int  # number of the token: the element in its context
    closed: bool = False
    has_layout: bool = False
    is_article: bool = False
    is_skipped: bool = False
    size: int = 0  # characters inside that may be main text
    links: int = 0
    unlinked: int = 0  # characters inside, but for links


@dataclass(slots=True)
class Block:
    inside: Element
    text: str


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """A page's container elements, each after its parent, and its blocks of text."""
    inside = Element("", "", None, 0)
    elements, blocks, pieces, at = [inside], [], [], 0
    still_open: Counter = Counter()
    in_link = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            blocks.append(Block(inside, text))
        pieces.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if not in_link:
            inside.unlinked += len(text.strip())

    def close(name: str) -> None:
        nonlocal inside
        while still_open[name]:
            done, inside = inside, inside.parent
            still_open[done.name] -= 1
            if done.name == name:
                done.closed = True
                return

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not tag[2]
            inside.links += in_link
        elif name and name not in INLINE:
            close_block()
            if tag[2]:
                close(name)
                continue
            if name not in IN_HEAD:
                close("head")
            if name == "main":
                for other in NOT_AROUND_MAIN:
                    close(other)
            if name in LAYOUT:
                inside.has_layout = True
            if name in CONTAINERS:
                names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])).lower() if tag[4] else ""
                # Long numbers tell pages apart, short ones columns.
                token = f"{inside.place} {name} {re.sub('[0-9]{3,}', '0', names)}"
                inside = Element(name, names, inside, xxhash.xxh64_intdigest(token.encode("utf-8", "replace")) - (1 << 63))
                elements.append(inside)
                still_open[name] += 1
    add(page[at:])
    close_block()
    return elements, blocks


def without_furniture(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Blocks that may be main text; those of an article element only, if there is one.

    An element named like furniture stays if it holds nearly all of that text,
    a form or an element left open if the page's layout lies in it.
    """
    for element in reversed(elements[1:]):
        outer = element.parent
        outer.has_layout |= element.has_layout
        outer.links += element.links
        outer.unlinked += element.unlinked
    for element in elements[1:]:
        around_page = element.has_layout and (element.name == "form" or not element.closed)
        element.is_skipped = element.parent.is_skipped or element.name in SKIPPED and not around_page
        element.is_article = element.parent.is_article or element.name in ("article", "main")
    shown = [block for block in blocks if not block.inside.is_skipped]
    shown = [block for block in shown if block.inside.is_article] or shown
    _measure(elements, shown)
    enough = NEARLY_ALL * elements[0].size
    for element in elements[1:]:
        element.is_skipped |= element.parent.is_skipped or (
            element.name not in NEVER_SKIPPED and element.size < enough
            and not SKIPPED_NAMES.isdisjoint(re.split(r"[\s_-]+", element.names)))
    return [block for block in shown if not block.inside.is_skipped]


def _measure(elements: list[Element], blocks: list[Block]) -> None:
    for element in elements:
        element.size = 0
    for block in blocks:
        block.inside.size += len(block.text)
    for element in reversed(elements[1:]):
        element.parent.size += element.size


def _without_menus(elements: list[Element], blocks: list[Block], fixed: set[int]) -> list[Block]:
    """Blocks outside the places in ``fixed`` and outside elements that hold several links and no other text."""
    left_out = {id(elements[0]): False}
    for element in elements[1:]:
        is_menu = element.links > 1 and not element.unlinked and element.name not in NEVER_SKIPPED
        left_out[id(element)] = left_out[id(element.parent)] or is_menu or element.place in fixed
    return [block for block in blocks if not left_out[id(block.inside)]]


def outline(page: str) -> list[dict]:
    """A page's tokens: how often and where they occur, and the text directly inside, as a hash and a size."""
    elements, blocks = parse(page)
    tokens: dict[int, dict] = {}
    for i, element in enumerate(elements):
        token = tokens.setdefault(element.place, {"place": element.place, "parent": element.parent and element.parent.place,
                                                  "n": 0, "first": i, "text": 0, "size": 0})
        token["n"] += 1
    for block in _without_menus(elements, without_furniture(elements, blocks), set()):
        token = tokens[block.inside.place]
        token["text"] = xxhash.xxh64_intdigest(block.text.encode("utf-8", "replace"), token["text"]) >> 1
        token["size"] += len(block.text)
    return list(tokens.values())


def slots(template: list[dict]) -> tuple[int | None, list[int]]:
    """The place whose slots hold nearly all text of a host, each text counted once, and the places of fixed text."""
    template = sorted(template, key=lambda token: token["first"])  # each after its parent
    known = {token["place"]: token for token in template}
    for token in reversed(template):
        outer = known.get(token["parent"]) or known.get(0)
        if outer and token["place"]:
            outer["size"] += token["size"]
            outer["texts"] = max(outer["texts"], token["texts"])
    if not known.get(0) or not known[0]["size"]:
        return None, []
    enough, varies = NEARLY_ALL * known[0]["size"], known[0]["texts"] > 1
    single = [token for token in template if token["n"] == 1 and token["place"]]
    main = [token["place"] for token in single if token["size"] >= enough]
    return main[-1] if main else None, [token["place"] for token in single if varies and token["texts"] == 1
                                        and 0 < token["size"] < (1 - NEARLY_ALL) * known[0]["size"]]


def main_text(page: str, main: int | None = None, fixed: list[int] | None = None) -> str:
    """A page's main text, given the place of its host's articles and places with the same text on every page."""
    elements, blocks = parse(page)
    shown = without_furniture(elements, blocks)
    if not any(block.inside.is_article for block in shown):
        within = {id(elements[0]): False}
        for element in elements[1:]:
            within[id(element)] = within[id(element.parent)] or element.place == main
        shown = ([block for block in shown if within[id(block.inside)]]
                 or _without_menus(elements, shown, set(fixed or ())))
    return "\n\n".join(block.text for block in shown)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """For each ``site`` of ``pages`` (site, html): ``main``, the place of its articles, and ``fixed``, places of fixed text.

    Only tokens on half of a site's pages or more are looked at, so a template
    grows with the size of pages and not with their number.
    """
    outlines = lambda: lambda batch: {"tokens": pa.array([outline(page) for page in batch], pa.list_(TOKEN))}
    read = pages.filter("html is not null").withColumn("page", F.xxhash64("html"))
    fields = "tokens array<struct<place: bigint, parent: bigint, n: int, first: int, text: bigint, size: bigint>>"
    checkpoint_root(pages.sparkSession)
    tokens = add_columns(read, "html", fields, outlines, keep_source=False).select("site", "page", F.inline("tokens")).checkpoint()
    # The occurrence vector of a token, as a sum over pages.
    on_page = F.xxhash64("page", "n").cast("decimal(20,0)")
    frequent = (tokens.groupBy("site", "place", "text")
                .agg(F.count("*").alias("pages"), F.sum(on_page).alias("vector"), F.max("n").alias("n"),
                     F.min("first").alias("first"), F.max("size").alias("size"), F.any_value("parent").alias("parent"))
                .groupBy("site", "place")
                .agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"), F.max("n").alias("n"),
                     F.min("first").alias("first"), F.sum("size").alias("size"), F.any_value("parent").alias("parent"),
                     F.count("*").alias("texts")))
    all_pages = frequent.filter("place = 0").select("site", F.col("pages").alias("all_pages"))
    frequent = frequent.join(all_pages, "site").filter("2 * pages >= all_pages").checkpoint()
    # A class is valid if its tokens keep one order on all pages.
    order = F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("first", "place"))), lambda token: token["place"]))
    valid = (tokens.select("site", "page", "place", "first").join(frequent.select("site", "place", "vector"), ["site", "place"])
             .groupBy("site", "page", "vector").agg(order.alias("order"))
             .groupBy("site", "vector").agg(F.min("order").alias("least"), F.max("order").alias("most"))
             .filter("least = most").select("site", "vector"))
    template = frequent.join(valid, ["site", "vector"]).groupBy("site").agg(
        F.collect_list(F.struct("place", "parent", "n", "first", "size", "texts")).alias("template"))

    def find_slots():
        def run(batch: list) -> dict[str, pa.Array]:
            found = [slots(tokens) for tokens in batch]
            return {"main": pa.array([main for main, _ in found], pa.int64()),
                    "fixed": pa.array([fixed for _, fixed in found], pa.list_(pa.int64()))}
        return run

    return add_columns(template, "template", "main bigint, fixed array<bigint>", find_slots, keep_source=False)


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text`` instead of ``page``: the main text, empty if there is none.

    Templates are deduced from all pages of a host; pages without a host count
    as those of one.  Null pages are empty, repeated rows stay, and a column
    ``text`` is replaced.
    """
    host = host_and_path(F.col(url))[0]
    templates = deduce_templates(pages.select(host.alias("site"), F.col(page).alias("html"))).checkpoint()
    few = templates.count() <= FEW_HOSTS
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", page.lower())]
    joined = (pages.select(F.struct(*others).alias("row"), F.col(page).alias("html"), host.alias("site"))
              .join(F.broadcast(templates) if few else templates, "site", "left")
              .select("row.*", F.struct("html", "main", "fixed").alias(page)))
    texts = lambda: lambda batch: {"text": pa.array([main_text(row["html"] or "", row["main"], row["fixed"]) for row in batch],
                                                    pa.string())}
    return add_columns(joined, page, "text string", texts, keep_source=False)
