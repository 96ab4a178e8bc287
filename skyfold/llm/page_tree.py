"""The element tree of a web page, with the measures that tell main text from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose text is never shown as running text.
UNSEEN = frozenset("script style noscript template svg title head select option textarea button iframe object".split())

#: Elements that start a block of text of their own; all others run on in their line.
BLOCKS = frozenset(
    "html body main article section nav aside header footer form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
    "thead tbody tfoot tr td th blockquote pre figure figcaption address details summary dialog fieldset hr center".split()
)

#: An opening tag ends an open element of these kinds, unless a container lies between.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("html body main article section nav aside header footer form div ul ol dl table td th blockquote figure".split())

#: Kinds of elements, each a measure of its own.
KINDS = ("p", "li", "div", "article main", "section", "nav", "aside", "header", "footer", "form", "h1 h2 h3 h4 h5 h6", "table tbody tr td", "ul ol dl", "blockquote pre", "figure figcaption")

#: Words in class, id and role, by what they say about an element.
TOKENS = (
    "article content entry post story text body main",
    "nav menu navbar breadcrumb breadcrumbs pagination pager toc",
    "header masthead top banner logo",
    "footer bottom copyright colophon legal",
    "sidebar aside rail widget related recommended",
    "ad ads advert advertisement sponsor sponsored promo",
    "cookie consent notice alert gdpr privacy popup modal",
    "comment comments reply replies discussion disqus respond",
    "form search subscribe newsletter signup login",
    "share social tags meta byline author",
)

#: Attribute whose value marks main text in training pages; it is no measure.
MARK = "data-part"

_TOKEN = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Elements of a page in page order; text runs refer to the block that holds them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.mark = [-1], ["html"], [""], [""]
        self.stack = [0]
        self.unseen = 0
        self.runs: list[tuple[int, int, bool, str]] = []  # element, block number, in a link, text
        self.block = 0
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen += 1
            self.stack.append(-1 if tag not in VOID else 0)
            self.open.append(tag)
            return
        if tag == "br":
            self.runs.append((self.node(), self.block, self.links > 0, " "))
        if tag in BLOCKS:
            self.end_open(tag)
            self.block += 1
            values = {k: v or "" for k, v in attrs}
            if tag != "hr":
                self.parent.append(self.node())
                self.tag.append(tag)
                self.names.append(" ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
                self.mark.append(values.get(MARK, ""))
                self.stack.append(len(self.tag) - 1)
                self.open.append(tag)
        elif tag not in VOID:
            self.links += tag == "a"
            self.stack.append(self.node())
            self.open.append(tag)

    def reset(self) -> None:
        super().reset()
        self.open: list[str] = ["html"]

    def node(self) -> int:
        return next((n for n in reversed(self.stack) if n >= 0), 0)

    def end_open(self, tag: str) -> None:
        """Close what the opening tag of a block ends by itself: a paragraph, or an item of its own kind."""
        ended = ("p", *ENDED_BY.get(tag, ()))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k] in ended:
                self.pop(k)
            elif self.open[k] in CONTAINERS:
                break

    def pop(self, depth: int) -> None:
        for tag in self.open[depth:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[depth:], self.stack[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k] == tag:
                self.pop(k)
                break
            if tag not in BLOCKS and self.open[k] in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.runs.append((self.node(), self.block, self.links > 0, data))

    def blocks(self, main: np.ndarray) -> str:
        """Text of the elements flagged in ``main``: one line a block, with single spaces."""
        parts: dict[int, list[str]] = {}
        for element, block, _, text in self.runs:
            if main[element]:
                parts.setdefault(block, []).append(text)
        return "\n".join(line for block in sorted(parts) if (line := " ".join("".join(parts[block]).split())))

    def measures(self) -> np.ndarray:
        """One row of measures for each element."""
        n = len(self.tag)
        text, linked, stops, count = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
        depth, place, children, paragraphs = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        for element, _, link, run in self.runs:
            size = len(run.strip())
            text[element] += size
            linked[element] += size * link
            stops[element] += run.count(".") + run.count(",")
        direct = text.copy()
        for k in range(1, n):
            up = self.parent[k]
            depth[k], place[k] = depth[up] + 1, children[up]
            children[up] += 1
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            paragraphs[k] += self.tag[k] == "p"
            for total in (text, linked, stops, count, paragraphs):
                total[up] += total[k]
        up = np.maximum(np.array(self.parent), 0)
        kinds = [[t in kind.split() for kind in KINDS] for t in self.tag]
        named = [[bool(found & group) for group in _GROUPS] for found in (set(_TOKEN.findall(x)) for x in self.names)]
        own = np.column_stack([np.array(kinds, float), np.array(named, float)])
        above = own.copy()
        for k in range(1, n):
            above[k] = np.maximum(above[k], above[self.parent[k]])
        return np.column_stack([
            np.log1p(text), np.log1p(direct), linked / np.maximum(text, 1), stops / np.maximum(text, 1) * 100, text / count, text / max(text[0], 1),
            text / np.maximum(text[up], 1), depth, place / np.maximum(children[up], 1), np.log1p(children), np.log1p(count), paragraphs / count,
            own, above,
        ])


_GROUPS = [frozenset(group.split()) for group in TOKENS]
