"""The main text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
its parent, and half of them to its grandparent. A container's points are
discounted by the share of its text that lies in links. The smallest element around
all containers with strong scores is kept whole, except for what is known to be
page furniture (menus, banners, forms, adverts, comments).
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|iframe|svg|textarea|title|object|canvas"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^<>]*+)>|<[!?/][^>]*+>", re.S | re.I)
_FURNITURE = frozenset("nav footer aside button select menu dialog head".split())
_BODY = frozenset("html body article main".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
    output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag on the left ends an open element on the right, as browsers do.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*")
# Words in class, id and role names that mark page furniture.
_FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb
    breadcrumbs comment comments commentlist complementary contentinfo cookie cookies consent discussion disqus
    feedback footer form gdpr masthead menu modal nav navbar navigation newsletter notice notices notification
    pagination pager popup promo promoted promotion recommended related replies respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())
# Those of them that mark other people's or other pages' prose, which may have articles of its own.
_REPLY_NAMES = frozenset("comment comments commentlist discussion disqus feedback related recommended replies respond".split())
# Those that also name parts of an article, as in "related-work": they count only among words for boxes.
_AMBIGUOUS_NAMES = frozenset("alert banner feedback notice notices promoted recommended related replies respond search share".split())
_BOX_NAMES = frozenset("""area articles bar block bottom box buttons container content group icons inner item items left links
    list main message page pages panel posts reader region right section site social stories text top user wrap wrapper""".split())
_PROSE_NAMES = frozenset("article body content entry main post story text".split())


def _furniture_names(attributes: str) -> set[str]:
    """The words in class, id and role names that mark an element as furniture."""
    found = set()
    for name in (n for m in _NAMES.findall(attributes) for n in m.strip("\"'").split()):
        words = {w.lower() for w in _WORD.findall(name)}
        marks = words & _FURNITURE_NAMES
        if marks - _AMBIGUOUS_NAMES or words <= marks | _BOX_NAMES:
            found |= marks
    return found


class _Node:
    __slots__ = ("tag", "parent", "skip", "names", "chars", "linked", "links", "points", "keep",
                 "hard", "named", "reply", "holds", "prose", "size", "opened")

    def __init__(self, tag: str, parent: _Node | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.names = {w.lower() for m in _NAMES.findall(attributes) for w in _WORD.findall(m)} if "=" in attributes else ()
        self.hard = tag in _FURNITURE or tag not in _BODY and bool(attributes and _HIDDEN.search(attributes))
        marks = _furniture_names(attributes) if self.names and tag not in _BODY else set()
        self.named = bool(marks)
        self.reply = not _REPLY_NAMES.isdisjoint(marks)
        if tag == "header" or "header" in self.names:
            outside = not self._inside("article", "main")
            self.hard |= outside and tag == "header"
            self.named |= outside
        if self.named and not self.reply:  # a class of its own, as in "content with-sidebar"
            self.named = _PROSE_NAMES.isdisjoint(
                w for m in _NAMES.findall(attributes) for w in m.strip("\"'").lower().split())
        self.named |= tag == "form"
        self.skip = bool(parent and parent.skip) or self.hard or self.named
        self.holds, self.prose, self.size = False, 0, 0
        self.opened = False  # whether a paragraph of prose has come in this element
        self.chars = self.linked = self.links = 0
        self.points, self.keep = 0.0, False

    def _inside(self, *tags: str) -> bool:
        node = self.parent
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0


def _parse(html: str) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """The block elements in page order, and the text blocks with their element.

    Inline elements don't end a block and get no node, unless they are furniture.
    """
    nodes = [_Node("html", None)]
    stack, blocks, opened = nodes[:], [], {}
    parts: list[str] = []
    in_link, linked, links = False, 0, 0

    def flush() -> None:
        nonlocal linked, links
        owner, text = stack[-1], " ".join("".join(parts).split())
        if text:
            owner.chars += len(text)
            owner.linked += min(linked, len(text))
            owner.links += links
            blocks.append((owner, text))
        parts.clear()
        linked = links = 0

    def close(tag: str) -> None:
        """End the innermost open ``tag`` and everything inside it."""
        flush()
        while (ended := stack.pop().tag) != tag:
            opened[ended] -= 1
        opened[tag] -= 1

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(unescape(html[at:m.start()]))
            linked += len(parts[-1]) * in_link
        at = m.end()
        end, tag, attributes = m.group(2, 3, 4) if m[3] else m.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not end
            links += in_link
        if tag in _VOID and tag != "hr":
            if tag == "br":
                parts.append(" ")
        elif end:
            if opened.get(tag):
                close(tag)
        else:
            node = _Node(tag, stack[-1], attributes)
            if tag in _INLINE and not (node.hard or node.named or node.skip and opened.get(tag)):
                continue
            if tag not in _INLINE and opened.get("p"):
                close("p")
            if stack[-1].tag in _ENDS.get(tag, ()):
                close(stack[-1].tag)
            flush()
            if tag != "hr":
                node.parent = stack[-1]
                stack.append(node)
                nodes.append(node)
                opened[tag] = opened.get(tag, 0) + 1
    parts.append(unescape(html[at:]))
    flush()
    _release(nodes, blocks)
    return nodes, [(owner, text) for owner, text in blocks if not owner.skip]


def _release(nodes: list[_Node], blocks: list[tuple[_Node, str]]) -> None:
    """Skip furniture, but no element named like it that wraps the article.

    Such an element holds ``main``, an article or most of the text in paragraphs; a form, whose
    labels may be the only paragraphs, most of all text.
    """
    for node in nodes[1:]:
        node.hard |= node.parent.hard
        node.reply |= node.parent.reply
    for owner, text in blocks:
        if not owner.hard and not owner.reply:
            owner.size += len(text)
            owner.prose += len(text) * (owner.tag == "p")
    for node in reversed(nodes[1:]):
        if not node.hard:
            node.parent.holds |= node.holds or node.tag == "main" or node.tag == "article" and not node.reply
            node.parent.prose += node.prose
            node.parent.size += node.size
    for node in nodes[1:]:
        wraps = node.holds or (2 * node.size > nodes[0].size if node.tag == "form" else 2 * node.prose > nodes[0].prose)
        node.skip = node.parent.skip or node.hard or node.named and not wraps


def _score(nodes: list[_Node], blocks: list[tuple[_Node, str]]) -> None:
    """Pass the points of the paragraphs up and sum lengths over the subtrees."""
    for owner, text in blocks:
        points = 1 + text.count(",") + text.count("\u3001") + text.count("\uff0c") + min(len(text) / 100, 3)
        points *= 1 - owner.density()
        parent = owner.parent or owner
        parent.points += points
        if parent.parent:
            parent.parent.points += points / 2
    for node in reversed(nodes):  # children come after their parents
        if node.tag in ("article", "main") or not _PROSE_NAMES.isdisjoint(node.names):
            node.points *= 1.5
        if node.parent and not node.skip:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.links += node.links


def _around(strong: list[_Node]) -> _Node:
    """The innermost element that is or holds all of ``strong``."""
    path, node = [], strong[0]
    while node:
        path.append(node)
        node = node.parent
    height = {id(node): i for i, node in enumerate(path)}  # of all nodes seen, where they meet the path
    top = 0
    for node in strong:
        way = []
        while id(node) not in height:
            way.append(id(node))
            node = node.parent
        height |= dict.fromkeys(way, height[id(node)])
        top = max(top, height[id(node)])
    return path[top]


def main_text(html: str | None) -> str:
    """The article of one page: its text blocks in page order, split by a blank line.

    NULL, empty and text-free pages give an empty string. Text without any
    markup is one block. Unclosed and misplaced tags are read as browsers do.
    """
    nodes, blocks = _parse(html or "")
    if not blocks:
        return ""
    _score(nodes, blocks)
    scores = [n.points * (1 - n.density()) for n in nodes]
    enough = max(scores) * 0.2
    best = _around([n for n, score in zip(nodes, scores) if score >= enough])
    for node in nodes:
        node.keep = bool(node is best or node.parent and node.parent.keep)
        # Lists and boxes made of links are menus, but after a paragraph beside them they are its sources.
        menu = node is not best and node.links > 2 and node.density() > 0.8
        if menu and not (node.parent and node.parent.opened):
            node.keep = False
        elif node.parent and not menu and node.tag == "p" and node.chars and not node.skip:
            node.parent.opened = True
    return "\n\n".join(text for owner, text in blocks if owner.keep)


def extract_text(html: Column) -> Column:
    """:func:`main_text` as a column expression, in Arrow batches."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
