"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple tree
matching into one wrapper per host; a node whose text hardly varies from page to
page is template, the others are slots with content. A page's text is what its main
region holds in slots, without the parts that HTML itself marks as navigation,
notices, forms or comments.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, stored

#: Pages with different main texts that a host needs before a node can be called template.
LEAST_PAGES = 8
#: A node is template if its texts are at most this share of the pages that have it.
VARIETY = 0.1

#: A tag ends at the first > outside a quoted value; a quote opens a value only after an equals sign.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>")
MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
ATTRIBUTE = re.compile(r"([^\s=/>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?+")
#: Elements without content, and elements whose content isn't markup.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math object".split())
#: Elements that start and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
#: Elements that never hold main text.
ASIDE = RAW | set("head nav aside footer form button select dialog menu".split())
#: Names in class, id or role that mark such parts, whatever the element. They don't count for a page's
#: article and the elements around it.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promoted promotion related replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget""".split())
#: Words that may stand beside them in a name: "share-buttons" is set aside, "share-price" isn't.
LAYOUT_WORDS = set("""area article articles bar block body bottom box button buttons column container content form
    header icons inner item items left link links list main module outer page panel post posts right row section site
    slot top unit wrap wrapper""".split())
#: Elements that close an open element of the same kind, up to the given parents.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"},
            "option": {"select"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Trees for alignment are at most this deep and this wide; elements beyond count for the one that holds them,
#: or for the one without a class. The text isn't limited.
MOST_DEPTH, MOST_LABELS = 200, 100


@dataclass
class Node:
    """An element with its siblings of the same label merged into it."""

    label: str
    children: dict[str, "Node"] = field(default_factory=dict)
    texts: list[str] = field(default_factory=list)
    template: bool = False


@dataclass(slots=True)
class Element:
    """An open element and what it passes on to the elements in it."""

    name: str
    node: Node
    depth: int = 0
    main: bool = False
    aside: bool = False
    #: The innermost element around the text that is named as set aside; 0 for none.
    named: int = 0
    #: The innermost element that makes a block of its text.
    block: Element | None = None


@dataclass
class Block:
    text: str
    node: Node
    main: bool
    aside: bool
    heading: bool
    named: int


def next_tag(html: str, at: int) -> tuple[int, int, str, str, str]:
    """The next tag: where it starts and ends, "/" if it closes an element, its name and its attributes.

    Comments and declarations have no name. A tag that is never finished takes the rest of the page."""
    found = MARKUP.search(html, at)
    if not found:
        return len(html), len(html), "", "", ""
    start = found.start()
    if tag := TAG.match(html, start):
        return start, tag.end(), tag[1], tag[2].lower(), tag[3]
    if html.startswith("<!--", start):
        end = html.find("-->", start + 2) + 3
        return start, end if end > 2 else len(html), "", "", ""
    unfinished = re.match("</?[a-zA-Z]", html[start:start + 3])
    end = 0 if unfinished else html.find(">", start) + 1
    return start, end or len(html), "", "", ""


def sets_aside(name: str, attributes: dict[str, str]) -> bool:
    """Whether class, id or role name an element as a part beside the main text.

    The id of a heading is only an anchor and doesn't count."""
    kinds = ("class", "role") if name in HEADINGS else ("class", "id", "role")
    for given in " ".join(attributes.get(kind, "") for kind in kinds).split():
        parts = set(re.split(r"[^a-z]+", given)) - {""}
        if parts & ASIDE_NAMES and parts <= ASIDE_NAMES | LAYOUT_WORDS:
            return True
    return False


def parse(html: str | None) -> tuple[Node, list[Block]]:
    """The merged element tree of a page, and its blocks of text in page order.

    The time grows with the length of the page, however its elements are nested."""
    root = Node("")
    blocks: list[Block] = []
    stack = [Element("", root)]
    stack[0].block = stack[0]
    opened: Counter[str] = Counter()
    # For each element named as set aside, the next such element around it, and how many there are up to it.
    outer_named, level = [0], [0]
    # The named elements around each main element, each article in one, and each other article.
    around: dict[str, list[int]] = {"main": [], "inner": [], "article": []}
    pending: list[str] = []
    place = stack[0]

    def close_block() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            node = place.block.node
            blocks.append(Block(text, node, place.main, place.aside, place.block.name in HEADINGS, place.named))
            node.texts.append(text)

    def close_from(depth: int) -> None:
        for element in stack[depth:]:
            opened[element.name] -= 1
        del stack[depth:]

    html, at = html or "", 0
    while at < len(html):
        start, end, closing, name, written = next_tag(html, at)
        text, now = html[at:start], stack[-1]
        if text.strip() and (not pending or (now.aside, level[now.named]) < (place.aside, level[place.named])):
            close_block()
            place = now
        # Parts set aside within a line of text are left out of it.
        if pending or text.strip():
            if (now.aside, now.named) == (place.aside, place.named):
                pending.append(text)
        at = end
        if name in BLOCK:
            close_block()
        elif name == "br" and pending:
            pending.append(" ")
        if not name or name in VOID:
            continue
        if closing:
            if opened[name]:
                close_from(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].name == name))
            continue
        if name in BLOCK and opened["p"]:
            close_from(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].name == "p"))
        if name in SIBLINGS and opened[name]:
            for depth in range(len(stack) - 1, max(0, len(stack) - MOST_DEPTH), -1):
                if stack[depth].name in SIBLINGS[name]:
                    break
                if stack[depth].name == name:
                    close_from(depth)
                    break
        parent = stack[-1]
        found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(written)} if written else {}
        here = name in ("article", "main") or found.get("role") == "main"
        aside = parent.aside or name in ASIDE or name == "header" and not parent.main or "hidden" in found \
            or found.get("aria-hidden") == "true"
        # An article within an article is a comment or a teaser.
        outer = here and not (name == "article" and opened["article"])
        named = parent.named
        if name not in ("html", "body") and not outer and sets_aside(name, found):
            outer_named.append(named)
            level.append(level[named] + 1)
            named = len(level) - 1
        if outer and not aside:
            around["main" if name != "article" else "inner" if parent.main else "article"].append(named)
        node = parent.node
        if parent.depth < MOST_DEPTH:
            label = name + "".join("." + x for x in found.get("class", "").split()[:1])
            if label not in node.children and len(node.children) >= MOST_LABELS:
                label = name if name in BLOCK else ""
            node = node.children.setdefault(label, Node(label))
        if name in RAW:
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
            continue
        element = Element(name, node, parent.depth + 1, (parent.main or here) and not aside, aside, named, parent.block)
        if name in BLOCK:
            element.block = element
        stack.append(element)
        opened[name] += 1
    close_block()
    # Where some articles are in fewer named elements than others, the others are comments or teasers.
    articles = around["inner" if around["main"] else "article"]
    fewest = min((level[named] for named in articles), default=0)
    holders = {0}
    for named in around["main"] + [x for x in articles if level[x] == fewest]:
        while named not in holders:
            holders.add(named)
            named = outer_named[named]
    for block in blocks:
        block.aside = block.aside or block.named not in holders
        block.main = block.main and not block.aside
    return root, blocks


def outline(node: Node) -> list:
    """A tree as nested lists [label, pages, texts seen, children]: a wrapper made of one page."""
    seen = {str(crc32("\n".join(node.texts).encode("utf-8", "surrogatepass"))): 1} if node.texts else {}
    return [node.label, 1, seen, [outline(child) for child in node.children.values()]]


def matching(left: list, right: list, label=lambda x: x[0], children=lambda x: x[3]) -> tuple[int, list]:
    """Simple tree matching: the most nodes that two trees share in order, and the matched child pairs."""
    if label(left) != label(right):
        return 0, []
    a, b = children(left), children(right)
    scores = [[matching(x, y, label, children)[0] for y in b] for x in a]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + scores[i][j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1] + 1, pairs[::-1]


#: Different texts remembered for a node; beyond them it is content for certain.
MOST_TEXTS = 64


def merge(left: list, right: list) -> list:
    """One wrapper from two: matched nodes add up their counts, others are taken over."""
    pages, seen = left[1] + right[1], dict(left[2])
    for text, count in right[2].items():
        seen[text] = seen.get(text, 0) + count
    if len(seen) > MOST_TEXTS:
        seen = dict(list(seen.items())[:MOST_TEXTS + 1])
    _, pairs = matching(left, right)
    children, matched = list(left[3]), {j for _, j in pairs}
    for i, j in pairs:
        children[i] = merge(left[3][i], right[3][j])
    return [left[0], pages, seen, children + [x for j, x in enumerate(right[3]) if j not in matched]]


def is_template(node: list) -> bool:
    return node[1] >= LEAST_PAGES and 0 < len(node[2]) <= min(MOST_TEXTS, VARIETY * node[1])


def mark(node: Node, wrapper: list) -> None:
    """Align a page with its host's wrapper and mark the template nodes."""
    node.template = is_template(wrapper)
    own = [node.label, 1, {}, [outline(child) for child in node.children.values()]]
    for i, j in matching(own, wrapper)[1]:
        mark(list(node.children.values())[i], wrapper[3][j])


@lru_cache(maxsize=256)
def read_wrapper(text: str) -> list:
    return json.loads(text)


def main_text(html: str | None, wrapper: str | None = None) -> str:
    """The main text of a page: blocks joined by an empty line; empty for null."""
    root, blocks = parse(html)
    if wrapper:
        mark(root, read_wrapper(wrapper))
    inside = any(block.main for block in blocks)
    return "\n\n".join(block.text for block in blocks if not block.aside and (block.main or not inside)
                       and (block.heading or not block.node.template))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for each host, from all of its pages.

    Pages of a host with the same main text count once. Tasks merge the others into a
    wrapper per host; these are merged in two steps, so that a host with most of the
    pages isn't gathered in one task."""
    def fold(wrappers: dict[str, list], host: str, wrapper: list) -> None:
        wrappers[host] = merge(wrappers[host], wrapper) if host in wrappers else wrapper

    def outlines(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch.host, batch.html):
                root, blocks = parse(html)
                text = "\n".join(b.text for b in blocks if not b.aside).encode("utf-8", "surrogatepass")
                rows.append((host, blake2b(text, digest_size=16).digest(), json.dumps(outline(root))))
            yield pd.DataFrame(rows, columns=["host", "text", "wrapper"], dtype="object")

    def merged(batches):
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, wrapper in zip(batch.host, batch.wrapper):
                fold(wrappers, host, json.loads(wrapper))
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(x) for x in wrappers.values()]},
                           dtype="object")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        wrappers: dict[str, list] = {}
        for host, wrapper in zip(rows.host, rows.wrapper):
            fold(wrappers, host, json.loads(wrapper))
        return pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(x) for x in wrappers.values()]})

    schema = "host string, wrapper string"
    distinct = (pages.select("host", "html").mapInPandas(outlines, "host string, text binary, wrapper string")
                .groupBy("host", "text").agg(F.min("wrapper").alias("wrapper")))
    partial = distinct.select("host", "wrapper").mapInPandas(merged, schema)
    halfway = partial.groupBy("host", (F.spark_partition_id() % 16).alias("share")).applyInPandas(join, schema)
    return halfway.groupBy("host").applyInPandas(join, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (columns url and html; others pass through).

    Returns (page, text): the whole row and its text, empty for null or empty html.
    Rows without a url are treated as pages of one unnamed host."""
    host = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z]+:)?//([^/?#]+)", 1), F.lit(""))
    hosted = pages.select(F.struct("*").alias("page"), F.lower(host).alias("host"))
    wrappers = stored(induce_wrappers(hosted.select("host", "page.html")), "wrappers")

    @F.pandas_udf("string")
    def text(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, w) for h, w in zip(html, wrapper)], dtype="object")

    return hosted.join(wrappers, "host", "left").select("page", text("page.html", "wrapper").alias("text"))


def page_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_text(corpus(spark, sf_dir, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
