"""Extracts the main text of web pages by scoring the containers of their paragraphs.

What is never part of an article (menus, footers, forms, adverts, comments and the like) is
dropped by tag, role or name, but a name never costs the page its article. Each remaining paragraph then gives points for its length and
commas to the containers around it, fewer to those further out, discounted by how much of their
text is links. The best container is kept with those of its siblings that read like text too.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import table, text_or_empty
from fieldvalue.session import ship_library

MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>?""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
SPACE = re.compile(r"\s+")

#: Elements without an end tag, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that end when another of the first group starts inside the same container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
#: Never article text: elements, roles, and words in class or id names.
DROPPED = frozenset("""head nav footer aside form button select option script style noscript template iframe svg canvas object menu
    dialog textarea audio video datalist title""".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar form".split())
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent
    cookie cookies footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination pager
    popup promo promoted promotion recommended related share sharing sidebar signup skip social sponsor sponsored
    subscribe toolbar widget widgets""".split())
READER_NAMES = frozenset("comment comments disqus replies respond".split())
#: A name that starts so tells what a box has around or in it, and one that starts like an article names its own heading.
STATES = frozenset("has with without no is not show hide".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
ARTICLE = frozenset(("article", "main"))
#: A box with a dropped name stays if it holds all articles of the page or, where none is marked, this share of its text.
MOST_TEXT = 0.9
#: A sibling of the best container stays if it has this share of its score, or few enough links.
SIBLING_SHARE, MOST_LINKS = 0.2, 0.5


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None
    children: list[Node | str] = field(default_factory=list)
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    in_doubt: bool = False


def _is_named_dropped(values: dict[str, str], in_article: bool) -> tuple[bool, bool]:
    """Whether a class or id name stands for something beside the article, and whether for readers' comments."""
    beside = readers = False
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = re.findall(r"[a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in STATES:
            found = DROPPED_NAMES.intersection(words)
            beside |= bool(found - {"header"} if in_article or words[0] in ARTICLE_NAMES else found)
            readers |= not READER_NAMES.isdisjoint(words)
    return beside, readers


def _is_dropped(tag: str, attributes: str, parent: Node) -> bool | None:
    """Whether an element goes with all it holds; None if only its name says so."""
    if tag in DROPPED:
        return True
    while parent.parent and parent.tag not in ARTICLE:
        parent = parent.parent
    if tag == "header" and parent.tag not in ARTICLE:  # an article's own header holds its heading
        return True
    if not attributes.strip():
        return False
    values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    if re.search(r"(?:^|\s)hidden(?:\s|$)", ATTRIBUTE.sub(" ", attributes)) or re.search(r"display\s*:\s*none", values.get("style", "").lower()):
        return True
    if tag in ("html", "body", *ARTICLE):
        return False
    beside, readers = _is_named_dropped(values, parent.tag in ARTICLE)
    return True if readers or values.get("role", "").lower() in DROPPED_ROLES else None if beside else False


def _settle_doubts(root: Node) -> None:
    """Drops the boxes that only their names speak against, but for those that hold the page's article."""
    nodes = [root]
    for node in nodes:
        nodes += [c for c in node.children if isinstance(c, Node)]
    if not any(node.in_doubt for node in nodes):
        return
    size, articles = {}, {}
    for node in reversed(nodes):
        inner = [c for c in node.children if isinstance(c, Node)]
        size[id(node)] = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(size[id(c)] for c in inner)
        articles[id(node)] = (node.tag in ARTICLE) + sum(articles[id(c)] for c in inner)
    for node in nodes:
        marked = articles[id(root)]
        holds_it = articles[id(node)] == marked if marked else size[id(node)] >= MOST_TEXT * size[id(root)]
        if node.in_doubt and not holds_it:
            node.children = []


def parse(page: str) -> Node:
    """The page's tree without dropped elements; forgiving about tags that are missing or misplaced."""
    root = here = Node("", None)
    at, skipping, depth = 0, "", 0
    while at < len(page):
        m = MARKUP.search(page, at)
        text = page[at:m.start() if m else len(page)]
        if text and not skipping:
            here.children.append(text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if skipping:
            depth += (tag == skipping) * (-1 if closing else 1)
            skipping = skipping if depth else ""
            continue
        if closing:
            node = here
            while node.parent and node.tag != tag:
                if node.tag in ARTICLE and tag in INLINE | {"p"}:
                    break
                node = node.parent
            if node.parent and node.tag == tag:
                here = node.parent
            continue
        if tag not in INLINE:  # a new block ends an open paragraph
            node = here
            while node.tag in INLINE and node.parent:
                node = node.parent
            if node.tag == "p" or tag in ENDED_BY.get(node.tag, ()):
                here = node.parent
        dropped = _is_dropped(tag, m[3], here)
        if tag in RAW and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif dropped and tag not in VOID:
            skipping, depth = tag, 1
        elif not dropped:
            node = Node(tag, here, in_doubt=dropped is None)
            here.children.append(node)
            if tag not in VOID and not m[3].endswith("/"):
                here = node
    _settle_doubts(root)
    return root


def blocks(top: Node) -> list[tuple[Node, str, int]]:
    """(innermost block element, text, characters in links) of each non-empty block below `top`, in page order."""
    found: list[tuple[Node, str, int]] = []
    parts: list[str] = []
    owner, linked = top, 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append((owner, text, min(len(text), linked)))
        parts.clear()
        linked = 0

    stack: list[tuple[Node | str | None, Node, bool]] = [(top, top, False)]
    while stack:
        item, block, in_link = stack.pop()
        if isinstance(item, str):
            owner = block
            parts.append(item)
            linked += len(item.strip()) * in_link
        elif item is None:
            flush()
        elif item.tag == "br":
            parts.append(" ")
        else:
            inline = item.tag in INLINE
            if not inline:
                flush()
                stack.append((None, block, False))
            inner = block if inline else item
            stack += [(c, inner, in_link or item.tag == "a") for c in reversed(item.children)]
    flush()
    return found


def main_text(page: str | None) -> str:
    """The article's blocks joined by line feeds; empty if there are none."""
    root = parse(page or "")
    found = blocks(root)
    if not found:
        return ""
    scored: list[Node] = []
    for owner, text, linked in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node, level = owner.parent or owner, 0
        while node:
            if node.score == 0 and node.chars == 0:
                scored.append(node)
            node.score += points / (1 if level == 0 else 2 if level == 1 else 3 * level)
            node.chars += len(text)
            node.link_chars += linked
            node, level = node.parent, level + 1

    def value(node: Node) -> float:
        return node.score * (1 - node.link_chars / max(1, node.chars))

    best = max(scored, key=value)
    around = best
    while around and around.tag not in ARTICLE:
        around = around.parent
    kept: set[int] = set()
    if around:  # the page says itself where its article is
        kept.add(id(around))
        for sibling in around.parent.children if around.parent else ():  # a story may go on in further ones
            if isinstance(sibling, Node) and sibling.tag == around.tag and value(sibling) >= SIBLING_SHARE * value(around):
                kept.add(id(sibling))
    else:
        kept.add(id(best))
        for sibling in best.parent.children if best.parent else ():
            if isinstance(sibling, Node) and (value(sibling) >= SIBLING_SHARE * value(best) or sibling.chars == 0):
                kept.add(id(sibling))
    lines = []
    for owner, text, linked in found:
        node = owner
        while node and id(node) not in kept:
            node = node.parent
        if node and (id(node) in (id(best), id(around)) or linked <= MOST_LINKS * len(text)):
            lines.append(text)
    return "\n".join(lines)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """`pages` with `out_col`, the main text of each.

    Null and empty pages, and those without an article, give an empty text. Pages may be of any length.
    Repeated rows each keep theirs, all other columns stay, and one called like `out_col` is replaced.
    An empty table gives an empty result.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def main_texts(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(out_col, main_texts(text_or_empty(html_col)))


def page_texts(spark, base: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(table(spark, base, "pages"))
    return found.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
