"""Training pages for the main-text model: common page layouts with marked parts.

Nobody labels the elements of crawled pages, so the model learns from layouts
whose parts are known. Containers, names, order and amounts vary at random.
"""

from __future__ import annotations

import random

from skyfold.llm.page_tree import MARK

_LETTERS = "etaoinshrdlucmfwypvbgk"

#: Ways to wrap the main text, outermost element first.
MAIN = (
    ("article",), ("main", "article"), ("main",), ("div#content", "article.post"), ("div.content",), ("div#main", "div.entry-content"),
    ("section.story", "div.article-body"), ("div.wrapper", "div.post-body"), ("div.page", "main#main-content"), ("table", "tr", "td.text"),
    ("div.container", "div.row", "div.story-text"), ("section", "article"), ("div.layout", "div.column", "article"), ("div",),
)

#: Parts around the main text, and whether they may also stand inside it.
REST = (
    ("nav", "links", False), ("div.menu", "links", False), ("ul.navbar", "items", False), ("header", "links", False), ("header.masthead", "lines", False), ("div#header", "lines", False),
    ("footer", "lines", False), ("div.footer", "links", False), ("div#bottom", "lines", False), ("aside", "prose", True), ("aside.sidebar", "links", False), ("div#sidebar", "prose", False),
    ("div.widget", "links", False), ("div.related", "links", True), ("section.recommended", "links", True), ("div.ad", "lines", True), ("div.advertisement", "prose", True),
    ("div.sponsored", "prose", True), ("div.promo", "lines", True), ("div.cookie-notice", "prose", False), ("div#cookie-banner", "lines", False), ("div.consent", "prose", False), ("div.alert", "lines", False),
    ("section.comments", "comments", True), ("div#comments", "comments", True), ("ol.comment-list", "comments", False), ("div.discussion", "comments", True),
    ("form", "fields", True), ("form.newsletter", "fields", True), ("div.subscribe", "lines", True), ("div.search", "fields", False), ("div.share", "links", True), ("ul.tags", "items", True), ("div.breadcrumbs", "links", False),
)


class Writer:
    """Writes one random page after another."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        out = [("".join(r.choices(_LETTERS, k=r.randint(2, 9)))) + r.choice(["", "", "", "", "", "", ",", "."]) for _ in range(r.randint(low, high))]
        return " ".join(out).capitalize() + "."

    def wrap(self, path: str, inside: str, mark: str = "") -> str:
        tag, name, kind = path, "", ""
        for sign, attribute in (("#", "id"), (".", "class")):
            if sign in path:
                tag, name = path.split(sign)
                kind = attribute
        return f"<{tag}{f' {kind}="{name}"' if kind else ''}{f' {MARK}="{mark}"' if mark else ''}>{inside}</{tag}>"

    def links(self, n: int, each: str = "a") -> list[str]:
        return [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(n)]

    def rest(self, path: str, kind: str) -> str:
        r = self.random
        if kind == "links":
            found = self.links(r.randint(2, 9))
            inside = "<ul>" + "".join(f"<li>{x}</li>" for x in found) + "</ul>" if r.random() < 0.6 else " ".join(found)
        elif kind == "items":
            inside = "".join(f"<li>{x}</li>" for x in self.links(r.randint(2, 8)))
        elif kind == "fields":
            inside = f"<label>{self.words(1, 4)}</label><input><p>{self.words(3, 20)}</p>"
        elif kind == "comments":
            each = r.choice(["div.comment", "li.comment", "article.comment", "div.reply"])
            inside = f"<h3>{self.words(1, 3)}</h3>" + "".join(self.wrap(each, f"<p>{self.words(4, 60)}</p>") for _ in range(r.randint(1, 6)))
        elif kind == "prose":
            inside = "".join(f"<p>{self.words(5, 40)}</p>" for _ in range(r.randint(1, 3)))
        else:
            inside = self.words(2, 30)
        return self.wrap(path, inside, "rest")

    def main(self) -> str:
        r = self.random
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
            text = self.words(1, r.choice([4, 40, 150]))
            text = f"<b>{text}" if r.random() < 0.1 else text.replace(",", f', <a href="/x">{self.words(1, 3)}</a>', 1) if r.random() < 0.15 else text
            form = r.random()
            parts.append(f"<h2>{self.words(1, 6)}</h2>" if form < 0.08 else f"<ul>{''.join(f'<li>{self.words(2, 20)}</li>' for _ in range(r.randint(2, 5)))}</ul>" if form < 0.15 else f"<blockquote>{text}</blockquote>" if form < 0.19 else f"<div>{text}</div>" if form < 0.24 else f"<p>{text}" + "</p>" * (r.random() < 0.9))
        if r.random() < 0.5:
            path, kind, _ = r.choice([x for x in REST if x[2]])
            parts.insert(r.randint(1, len(parts)), self.rest(path, kind))
        *outer, inner = r.choice(MAIN)
        body = self.wrap(inner, "".join(parts), "main")
        for k, path in enumerate(reversed(outer)):
            beside = self.rest(*r.choice(REST)[:2]) if r.random() < 0.3 and path not in ("table", "tr") else ""
            body = self.wrap(path, body + beside)
        return body

    def page(self) -> str:
        r = self.random
        before, after = ([self.rest(*x[:2]) for x in r.choices(REST, k=r.randint(0, 4))] for _ in range(2))
        inside = "".join([*before, self.main(), *after])
        return f"<html><body>{self.wrap(r.choice(['div.page', 'div#wrapper', 'div']), inside) if r.random() < 0.3 else inside}</body></html>"


def training_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` pages; the same for the same seed."""
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
