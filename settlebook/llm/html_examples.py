"""A small synthetic training set for the block classifier, for users who have no labelled pages.

The pages use common layouts, from semantic markup to plain ``div`` and table layouts, filled with
placeholder words. The classifier only uses structural features, so the wording is irrelevant.
"""

from __future__ import annotations

import random
import re
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# Title, story and ``{summary}`` placeholders are main text. All others are boilerplate.
_LAYOUTS = (
    "<header><h1>{label}</h1><p>{line}</p></header><nav>{menu}</nav><main><article>{title}{story}"
    "</article><section id='comments'>{comments}</section></main><aside>{teasers}</aside>"
    "<footer><p>{prose}</p></footer>",
    "<nav>{menu}</nav><div class='advert'>{line}</div><article>{title}{story}</article>"
    "<footer>{line}</footer>",
    "<div>{prose}</div><div>{menu}</div><article><header>{title}</header><section>{story}</section>"
    "<section>{story}</section><footer>{links}</footer></article><div>{comments}</div><p>{line}</p>",
    "<div class='cookie-notice'><p>{prose}</p></div><div id='menu'>{links}</div><div class='post'>"
    "{title}<div class='entry-content'>{story}</div></div><div class='comments'>{comments}</div>"
    "<div class='sidebar'>{teasers}</div><div class='footer'>{line}</div>",
    "<form><div id='header'>{line}</div><div id='content'>{title}{story}</div><div>{line}</div></form>",
    "<div>{menu}</div><div>{line}</div><div><div>{title}{story}</div><div>{teasers}</div></div>"
    "<div>{comments}</div><div>{line}</div>",
    "<div><div>{label}</div>{menu}</div><div>{title}<div>{story}</div></div><div>{comments}</div>"
    "<form><p>{line}</p></form><div><p>{line}</p>{links}</div>",
    "<table><tr><td>{links}<tr><td>{menu}<td>{title}{story}<td>{teasers}<tr><td>{line}</table>",
    "<div>{links}</div><div><p>{line}</p></div><div>{title}{story}</div><div><p>{line}</p></div>",
    "<nav>{menu}</nav>{title}{story}<footer>{prose}</footer>",
    "<main>{story}</main><div>{line}</div>",
    "<div>{links}</div><div class='story'>{title}<div>{story}</div><div>{story}</div><div>{story}</div>"
    "<div>{story}</div></div><div>{prose}</div>",
    "<main><article>{title}{story}</article><section><h2>{label}</h2><p>{prose}</p><p>{prose}</p>"
    "</section></main>",
    "<div class='content'><div>{prose}</div><div>{title}{story}<div>{comments}</div></div>"
    "<div>{teasers}</div><div>{line}</div></div>",
    "<div><h1>{label}</h1></div>{menu}<div class='sidebar-left'><div>{minor_title}{story}</div>"
    "<div class='widget'><p>{prose}</p></div></div><div><p>{prose}</p></div>",
    "<div>{links}</div><div><header>{title}</header><div>{story}</div></div><div>{comments}</div>",
    "<div>{menu}</div><div><div>{title}{summary}</div><div>{story}{story}</div></div><div>{teasers}</div>",
    "<div>{menu}</div><div>{title}{boxed_story}<div>{comments}</div></div><div><p>{prose}</p></div>",
    "<article><div>{links}</div><div><div>{title}</div></div>{story}<section>{comments}</section>"
    "<section><h2>{label}</h2>{menu}</section></article>",
    "<div>{links}</div><div>{title}{story}{replies}</div>",
    "<nav>{menu}</nav><article>{title}<p>{links}</p>{story}</article><div>{line}</div>",
    "<div>{line}</div><div class='post'>{title}{menu}{story}</div><footer>{links}</footer>",
    "{story}",
    "<nav>{menu}</nav><div>{menu}</div><div>{links}</div><footer>{line}</footer>",
    "<nav>{menu}</nav><main><section>{title}{story}{story}</section><section>{minor_title}{story}</section>"
    "<section>{minor_title}{story}</section><section>{comments}</section></main><footer>{line}</footer>",
    "<div>{menu}</div><div><div>{title}{story}{story}</div><div class='ad'>{line}</div><div>{story}{story}</div>"
    "<div>{teasers}</div></div><div>{line}</div>",
)
_STORY_PARTS = (
    "long",
    "long",
    "long",
    "short",
    "linked",
    "heading",
    "list",
    "quote",
    "table",
    "code",
    "insert",
)
_PARTS_AFTER_HEADING = ("long", "long", "short", "list", "table")
# Boilerplate inserted in the middle of a story.
_BOILERPLATE_TEMPLATES = (
    "<div class='ad'>{line}</div>",
    "<aside><p>{prose}</p></aside>",
    "<div>{links}</div>",
    "<div>{line}</div>",
    "<form><p>{line}</p></form>",
    "{menu}",
    "<h3>{label}</h3>{menu}",
    "<aside><h3>{label}</h3><p>{prose}</p></aside>",
    "<div><h4>{label}</h4><p>{line}</p></div>",
    "<div>{line}</div><div>{line} <a href='/'>{label}</a></div>",
)


def generate_labelled_pages(
    pages_per_layout: int = 20, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [
        _PageGenerator(rng).page(layout)
        for layout in _LAYOUTS
        for _ in range(pages_per_layout)
    ]


def create_example_pages(spark: SparkSession) -> DataFrame:
    """Return ``generate_labelled_pages()`` as a DataFrame with ``html`` and ``text`` columns."""
    return spark.createDataFrame(generate_labelled_pages(), "html string, text string")


class _PageGenerator:
    """Fills each layout placeholder by calling the method of the same name, and records the main text."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._numbers = count()
        self._main = []

    def page(self, layout: str) -> tuple[str, str]:
        html = f"<html><body>{self._fill(layout)}</body></html>"
        return html, "\n".join(self._main)

    def title(self) -> str:
        return f"<h1>{self._main_text(1, 14)}</h1>"

    def minor_title(self) -> str:
        return f"<h2>{self._main_text(3, 14)}</h2>"

    def summary(self) -> str:
        return f"<p>{self._main_text(8, 30)}</p>"

    def boxed_story(self) -> str:
        return "".join(
            f"<div><p>{self._main_text(5, 120)}</p></div>"
            for _ in range(self._chance.randint(2, 9))
        )

    def story(self) -> str:
        parts = [f"<p>{self._main_text(8, 120)}</p>"]
        for _ in range(self._chance.choice([0, 2, 5, 9, 14])):
            parts.append(self._story_part(self._chance.choice(_STORY_PARTS)))
        return "".join(parts)

    def label(self) -> str:
        return self._words(1, 4)

    def line(self) -> str:
        return self._words(3, 20)

    def prose(self) -> str:
        return self._words(10, 70)

    def links(self) -> str:
        return " | ".join(
            f"<a href='/'>{self.label()}</a>" for _ in range(self._chance.randint(1, 6))
        )

    def menu(self) -> str:
        return (
            "<ul>"
            + self._fill("<li><a href='/'>{label}</a>" * self._chance.randint(2, 6))
            + "</ul>"
        )

    def teasers(self) -> str:
        teaser = "<div><h4><a href='/'>{line}</a></h4><p>{line}</p></div>"
        return self._fill("<h3>{label}</h3>" + teaser * self._chance.randint(1, 3))

    def comments(self) -> str:
        comment = "<div><div><a href='/'>{label}</a> {label}</div><p>{prose}</p></div>"
        return self._fill("<h3>{label}</h3>" + comment * self._chance.randint(1, 4))

    def replies(self) -> str:
        return (
            "<ol>"
            + self._fill(
                "<li><b>{label}</b><p>{prose}</p></li>" * self._chance.randint(1, 4)
            )
            + "</ol>"
        )

    def _story_part(self, kind: str) -> str:
        if kind == "insert":
            return self._fill(self._chance.choice(_BOILERPLATE_TEMPLATES))
        if kind == "list":
            return f"<ul><li>{self._main_text(1, 12)}<li>{self._main_text(1, 12)}</ul>"
        if kind == "code":
            return f"<div><pre>{self._main_text(1, 40)}</pre></div>"
        if kind == "quote":
            return f"<blockquote><p>{self._main_text(5, 50)}</p></blockquote>"
        if kind == "table":
            return f"<table><tr><th>{self._main_text(1, 3)}<td>{self._main_text(1, 6)}</table>"
        if kind == "heading":
            return f"<h2>{self._main_text(1, 8)}</h2>{self._story_part(self._chance.choice(_PARTS_AFTER_HEADING))}"
        if kind == "linked":
            words = self._main_text(3, 30).split()
            link_end = self._chance.randint(1, 2 * len(words) // 3)
            return f"<p><a href='/'>{' '.join(words[:link_end])}</a> {' '.join(words[link_end:])}</p>"
        return f"<p>{self._main_text(20, 150) if kind == 'long' else self._main_text(1, 10)}</p>"

    def _fill(self, template: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda match: getattr(self, match[1])(), template)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"word{next(self._numbers)}"
            for _ in range(self._chance.randint(min_words, max_words))
        )

    def _main_text(self, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return self._main[-1]
