"""Synthetic labelled pages for bootstrapping a content extractor.

Pages contain filler text in common web layouts, marked up with semantic tags, descriptive class
names, or neither.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from tillstar.llm.page_tree import HINT_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NESTED_BLOCKS = (
    ("figure", "figcaption"),
    ("blockquote", "p"),
    ("section", "p"),
    ("div", "p"),
)
_INTERRUPTIONS = ("advert", "advert", "sidebar", "form", "notice", "menu")
_NEUTRAL_CLASSES = ("", "container", "wrapper", "row", "col-8", "inner", "box", "x7f")


class _PageGenerator:
    """Generates one random page and records the text of its article blocks in `main`."""

    def __init__(self, rng: random.Random):
        self._draw = rng
        self._semantic = rng.choice((0.0, 0.5, 1.0))
        self._named = rng.choice((0.0, 0.8, 1.0, 1.0, 1.0))
        self.main: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._draw.randint(min_count, max_count))

    def _words(self, max_words: int) -> str:
        word_indices = self._some(1, max_words)
        return " ".join(
            "".join(self._draw.choices(string.ascii_lowercase, k=4 + i % 3))
            for i in word_indices
        )

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _div(self, inner: str) -> str:
        return f'<div class="{self._draw.choice(_NEUTRAL_CLASSES)}">{inner}</div>'

    def _region(self, hint: str, inner: str, may_be_bare: bool = False) -> str:
        if hint in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[hint]}>{inner}</{_SEMANTIC_TAGS[hint]}>"
        if may_be_bare and not self._chance(self._named):
            return self._div(inner)
        tag = self._draw.choice(
            ("div", "div", "section", "div" if "<" in inner else "p")
        )
        return f'<{tag} class="{self._draw.choice(HINT_WORDS[hint])}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [self._link(self._words(max_words)) for _ in self._some(1, 6)]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        )

    def _blurb(self) -> str:
        if self._chance(0.5):
            return self._words(40)
        return "".join(f"<p>{self._words(50)}</p>" for _ in self._some(1, 3))

    def _comments(self) -> str:
        tag = self._draw.choice(("div", "article", "li", "p"))
        attrs = self._draw.choice(("", ' class="comment"'))
        entries = "".join(
            f"<{tag}{attrs}><b>{self._words(2)}</b> {self._words(80)}</{tag}>"
            for _ in self._some(1, 7)
        )
        return self._region(
            "comments", f"<h3>{self._words(2)}</h3>" * self._chance(0.6) + entries
        )

    def _clutter(self, hint: str, may_be_bare: bool = True) -> str:
        heading = f"<h3>{self._words(3)}</h3>" * self._chance(0.5)
        match hint:
            case "menu" | "social":
                return self._region(hint, self._links(2), may_be_bare=True)
            case "header":
                tag = self._draw.choice(("h1", "h2", "div", "div", "p"))
                menu = self._clutter("menu") * self._chance(0.6)
                return self._region(
                    hint,
                    f"<{tag}>{self._words(5)}</{tag}>{menu}",
                    may_be_bare and bool(menu),
                )
            case "footer":
                return self._region(
                    hint,
                    self._words(25) + self._links(2) * self._chance(0.5),
                    may_be_bare,
                )
            case "sidebar" if self._chance(0.5):
                return self._region(hint, heading + self._links(9), may_be_bare=True)
            case "sidebar" if self._chance(0.3):
                teasers = (
                    f"<article>{self._link(self._words(8))}{self._blurb()}</article>"
                    for _ in self._some(1, 3)
                )
                return self._region(hint, "".join(teasers))
            case "form":
                return self._region(
                    hint,
                    f"{heading}{self._blurb()}<label>{self._words(3)}</label><input>",
                )
            case "notice" if self._chance(0.15):
                return f"<dialog>{self._blurb()}</dialog>"
            case "comments":
                return self._comments()
            case _:
                return self._region(
                    hint, self._blurb() + self._link(self._words(3)) * self._chance(0.3)
                )

    def _any_of(self, probability: float, *hints: str, may_be_bare: bool = True) -> str:
        return "".join(
            self._clutter(hint, may_be_bare)
            for hint in hints
            if self._chance(probability)
        )

    def _own(self, tag: str, max_words: int) -> str:
        """Generate an article block and record its text in `main`."""
        text = markup = self._words(max_words)
        if self._chance(0.15):
            prefix = f"{text} " * self._chance(0.9)
            link_text = self._words(6)
            text = prefix + link_text
            markup = prefix + self._link(link_text)
        self.main.append(text)
        return f"<{tag}>{markup}</{tag}>" if tag else f"{markup}<br>"

    def _passage(self, text_tag: str, max_words: int) -> str:
        match self._draw.randrange(24):
            case 0 | 1:
                return self._own(
                    self._draw.choice(("h2", "h2", "h3", "h4", "h5", "h6")), 6
                )
            case 2 | 3:
                outer, item = self._draw.choice(
                    (
                        ("ul", "li"),
                        ("ul", "li"),
                        ("ol", "li"),
                        ("dl", "dt"),
                        ("dl", "dd"),
                    )
                )
                return f"<{outer}>{''.join(self._own(item, 12) for _ in self._some(1, 4))}</{outer}>"
            case 4:
                rows = (
                    f"<tr>{self._own('th', 2)}{self._own('td', 5)}</tr>"
                    for _ in self._some(1, 3)
                )
                return f"<table>{''.join(rows)}</table>"
            case 5 | 6:
                outer, inner = self._draw.choice(_NESTED_BLOCKS)
                return f"<{outer}>{self._own(inner, max_words)}</{outer}>"
            case 7:
                return self._own(self._draw.choice(("pre", "blockquote")), 30)
            case 8 | 9 | 10:
                return self._clutter(
                    self._draw.choice(_INTERRUPTIONS), may_be_bare=False
                )
            case _:
                return self._own(
                    text_tag, self._draw.choice((2, max_words, max_words, max_words))
                )

    def _article(self) -> str:
        is_semantic = self._chance(self._semantic)
        max_words = self._draw.choice(
            (2, 10, 40, 90, 150) if is_semantic or self._named == 1 else (60, 120)
        )
        text_tag = self._draw.choice(("p", "p", "p", "p", "div", ""))
        inner = (
            self._own(self._draw.choice(("h1", "h1", "h1", "h2")), min(max_words, 10))
            if self._chance(0.85)
            else ""
        )
        if inner and is_semantic and self._chance(0.2):
            inner = self._region("header", inner)
        body = self._own(text_tag, max_words)
        body += "".join(
            self._passage(text_tag, max_words)
            for _ in self._some(0, self._draw.choice((1, 6, 16)))
        )
        inner += (
            self._region("content", body, may_be_bare=True)
            if self._chance(0.3)
            else body
        )
        inner += self._any_of(
            0.1, "social", "footer", "sidebar", "comments", may_be_bare=False
        )
        if not is_semantic:
            return self._region("content", inner, may_be_bare=True)
        return (
            f"<article>{inner}</article>"
            if self._chance(0.85)
            else f"<main>{inner}</main>"
        )

    def page(self) -> str:
        middle = self._any_of(0.2, "menu", "advert", "notice") + (
            self._article() if self._chance(0.96) else ""
        )
        if "<article><" in middle and self.main and self._chance(0.3):
            middle += self._div(self._blurb()) if self._chance(0.6) else self._blurb()
        middle += self._any_of(0.25, "sidebar", "comments", "form")
        if "<main>" not in middle and self._chance(0.4):
            middle = (
                f"<main>{middle}</main>"
                if self._chance(self._semantic)
                else self._region("content", middle, True)
            )
        columns = [
            self._any_of(0.2, "sidebar"),
            middle,
            self._any_of(0.3, "sidebar", "advert"),
        ]
        top, bottom = self._any_of(0.6, "header", "menu"), self._any_of(0.8, "footer")
        if self._chance(0.12) and self.main:
            top, bottom = (
                section or self._words(8)
                for section in (top, bottom if self._chance(0.4) else "")
            )
            columns[0] = columns[0] or self._links(2)
            rows = [top] * self._chance(0.6) + ["<td>".join(columns), bottom]
            return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        if self._chance(0.3):
            columns = [self._div("".join(columns))]
        body = (
            self._any_of(0.2, "notice")
            + top
            + self._any_of(0.3, "advert")
            + "".join(columns)
            + bottom
        )
        if self._chance(0.04) and "<h1>" in middle:
            return f"<form>{body}</form>"
        return self._div(body) if self._chance(0.25) else body

    def bare_page(self) -> str:
        """Generate a page with its main text directly in the body or in a single generic `div`."""
        add_boilerplate = self._chance(0.5)
        text_tag = self._draw.choice(("p", "p", "div", ""))
        blocks = [self._own("h1", 8)] if self._chance(0.5) else []
        blocks += (
            self._own(text_tag, self._draw.choice((3, 60)))
            for _ in self._some(1, self._draw.choice((1, 6)))
        )
        text = self._div("".join(blocks)) if self._chance(0.25) else "".join(blocks)
        top = ("header", "menu", "advert")
        bottom = ("comments", "footer")
        return text.join(
            self._any_of(0.6 * add_boilerplate, *hints, may_be_bare=False)
            for hints in (top, bottom)
        )


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `(html, main_text)` for `count` random pages. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for page_index in range(count):
        generator = _PageGenerator(rng)
        body = generator.page() if page_index % 8 else generator.bare_page()
        yield f"<html><body>{body}</body></html>", " ".join(generator.main)
