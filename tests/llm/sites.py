"""Synthetic test pages, generated by different rules than the classifier's training examples.

Each page randomizes its markup style, wrappers and boilerplate, giving thousands of layouts.
"""

import random

from tests.llm.corpus import random_text

CLASS_NAMES = {
    "header": ["site-header", "top", "branding"],
    "nav": ["mainmenu", "navbar", "links"],
    "aside": ["sidebar", "rail", "col-right"],
    "footer": ["site-footer", "bottom", "legal"],
    "article": [
        "post",
        "story-body",
        "text",
        "entry has-comments",
        "post comments-open",
    ],
    "section": ["comments", "thread", "feedback"],
    "notice": ["cookie-bar", "alert", "overlay"],
    "advert": ["ad-slot", "promo", "partner"],
    "wrapper": [
        "container",
        "content-sidebar-wrap",
        "layout right-sidebar",
        "row",
        "site-content",
    ],
}


class SiteGenerator:
    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.habit = self.chance.choice(["semantic", "named", "opaque", "bare"])
        self.main = []

    def words(self, min_words, max_words):
        return random_text(
            self.chance.random(), self.chance.randint(min_words, max_words)
        )

    def kept(self, min_words, max_words):
        self.main.append(self.words(min_words, max_words))
        return self.main[-1]

    def maybe(self, html, probability=0.6):
        return html if self.chance.random() < probability else ""

    def opening(self, role):
        if self.habit == "semantic" and role in (
            "header",
            "nav",
            "aside",
            "footer",
            "article",
            "section",
        ):
            return role
        if self.habit == "bare":
            return "div"
        if self.habit == "opaque" or role not in CLASS_NAMES:
            return f"div class='c{self.chance.randrange(999)}'"
        return f"div class='{self.chance.choice(CLASS_NAMES[role])}'"

    def box(self, role, *contents):
        start_tag = self.opening(role)
        return "".join(
            f"<{start_tag}>{content}</{start_tag.split()[0]}>" for content in contents
        )

    def links(self, max_words):
        items = (
            f"<li><a href='/'>{self.words(1, max_words)}</a></li>"
            for _ in range(self.chance.randint(3, 8))
        )
        return f"<ul>{''.join(items)}</ul>"

    def passage(self):
        parts = [f"<p>{self.kept(20, 90)}</p>"]
        block_factories = [
            *[lambda: f"<p>{self.kept(2, 120)}</p>"] * 6,
            lambda: f"<h3>{self.kept(2, 7)}</h3><p>{self.kept(20, 60)}</p>",
            lambda: f"<blockquote><p>{self.kept(8, 40)}</p></blockquote>",
            lambda: f"<ol><li>{self.kept(2, 15)}</li><li>{self.kept(2, 15)}</li></ol>",
            lambda: f"<table><tr><td>{self.kept(1, 4)}</td><td>{self.kept(1, 4)}</td></tr></table>",
            lambda: self.box(
                "advert", f"{self.words(3, 12)} <a href='/'>{self.words(1, 3)}</a>"
            ),
        ]
        return "".join(
            parts
            + [
                self.chance.choice(block_factories)()
                for _ in range(self.chance.randint(0, 6))
            ]
        )

    def article(self):
        level = self.chance.choice([1, 1, 2])
        headline = f"<h{level}>{self.kept(3, 12)}</h{level}>"
        layout = self.chance.choice(["flat", "flat", "body", "sections", "boxed"])
        if layout == "boxed":
            body = self.box(
                "part",
                *[
                    f"<p>{self.kept(10, 90)}</p>"
                    for _ in range(self.chance.randint(2, 8))
                ],
            )
        elif layout == "sections":
            body = self.box(
                "part", *[self.passage() for _ in range(self.chance.randint(2, 4))]
            )
        else:
            body = (
                self.passage() if layout == "flat" else self.box("part", self.passage())
            )
        return self.box("article", headline + body)

    def page(self):
        """Return the page's HTML and its expected main text."""
        site_name = self.words(1, 3)
        article = self.article()
        replies = [
            f"<b>{self.words(1, 2)}</b><p>{self.words(5, 90)}</p>"
            for _ in range(self.chance.randint(1, 9))
        ]
        comments = self.box(
            "section", f"<h3>{self.words(1, 2)}</h3>{self.box('reply', *replies)}"
        )
        sidebar = self.box(
            "aside",
            f"<h3>{self.words(1, 3)}</h3><p>{self.words(15, 60)}</p>{self.links(9)}",
        )
        form = f"<form><p>{self.words(8, 30)}</p><label>{self.words(1, 2)}</label><input></form>"
        columns = [
            self.box("column", article + self.maybe(comments) + self.maybe(form)),
            self.maybe(sidebar),
        ]
        self.chance.shuffle(columns)
        brand = self.chance.choice(
            [
                f"<h1>{site_name}</h1><p>{self.words(4, 12)}</p>",
                f"<a href='/'>{site_name}</a>",
            ]
        )
        body = (
            self.maybe(
                self.box("notice", f"<p>{self.words(20, 60)}</p><button>OK</button>")
            )
            + self.box("header", brand)
            + self.box("nav", self.links(2))
            + self.maybe(self.box("advert", self.words(4, 20)))
            + self.box("wrapper", "".join(columns))
            + self.box(
                "footer", f"<p>{self.words(6, 50)}</p>{self.maybe(self.links(2))}"
            )
        )
        title = self.chance.choice(
            [
                self.main[0],
                f"{self.main[0]} | {site_name}",
                self.main[0][:60],
                site_name,
            ]
        )
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self.main),
        )
