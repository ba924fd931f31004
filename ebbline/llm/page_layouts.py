"""Generate labelled synthetic pages from common website components to train the content model.

Crawled pages can only be weakly labelled if they use ``<article>``. Synthetic pages cover the cases
those miss: containers with or without class names, table layouts, and comments, adverts and forms
in or beside the article. Words are random letters, since the model does not use their content.
"""

import random
import string
from functools import partial

from ebbline.llm.dom import HINT_WORDS

# HTML tag for each component on pages that use semantic markup.
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "related": "aside",
    "footer": "footer",
    "form": "form",
}
_STYLES = {"semantic": 4, "named": 4, "nameless": 3}


def generate_synthetic_pages(
    count: int = 700, seed: int = 1
) -> list[tuple[str, list[str]]]:
    """Generate (HTML, main content blocks) pairs. Output is deterministic for given arguments."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(5000)]
    return [_SyntheticPage(rng, words).compose() for _ in range(count)]


class _SyntheticPage:
    def __init__(self, rng: random.Random, words: list[str]):
        self._chance, self._words = rng, words
        self._style = rng.choices(list(_STYLES), list(_STYLES.values()))[0]
        self._title_tag = rng.choices(["h1", "h2", ""], [7, 1, 2])[0]
        self._main_blocks: list[str] = []

    def compose(self) -> tuple[str, list[str]]:
        if self._maybe(0.1):
            return self._story(self._maybe(0.4)), self._main_blocks
        top = self._some(
            {self._notice: 0.4, self._header: 0.7, self._menu: 0.8, self._advert: 0.4}
        )
        use_table = self._style != "semantic" and self._maybe(0.25)
        has_container = self._maybe(0.4 if use_table else 0.8)
        # Without an article container, comments with no class name look like article sections.
        after_article = self._some(
            {self._related: 0.3, self._comments: 0.5, self._form: 0.2}
        )
        after_article *= has_container or self._style != "nameless"
        columns = [
            self._story(has_container) + after_article,
            self._some({self._sidebar: 0.6}),
        ]
        if not use_table and self._maybe(0.5):
            columns[0] = self._box("content", columns[0], "main")
        self._chance.shuffle(columns)
        middle = "".join(columns)
        if use_table:
            cells = "<td>".join(
                [self._repeat(0, 6, lambda: f"{self._link()}<br>"), *columns]
            )
            notes = self._repeat(
                0, 2, lambda: f"{'<tr>' * self._maybe(0.5)}<td>{self._text(2, 9)}"
            )
            top, middle = "", f"<table><tr><td>{top}<tr><td>{cells}{notes}</table>"
        elif self._maybe(0.15):
            middle = f'<div class="layout has-{self._name("sidebar")}">{middle}</div>'
        page = (
            top
            + middle
            + self._some({self._advert: 0.2, self._footer: 0.9, self._notice: 0.2})
        )
        wrapper = self._chance.choices(["body", "div", "form"], [6, 3, 1])[0]
        return f"<{wrapper}>{page}</{wrapper}>", self._main_blocks

    def _story(self, has_container: bool) -> str:
        if self._style != "nameless" and self._maybe(0.05):
            return ""
        title_tag = self._title_tag
        head = title_tag and f"<{title_tag}>{self._main(1, 12)}</{title_tag}>"
        if self._style != "nameless" and self._maybe(0.3):
            head += self._box("byline", self._text(2, 6))
        tag = self._chance.choices(["p", "div", "hr"], [7, 1, 1])[0]
        n_blocks = self._chance.choice([1, 1, 2, 4, 7, 12, 20])
        wrap_block = partial(self._box, "content") if self._maybe(0.12) else str
        body = "".join(wrap_block(self._block(tag)) for _ in range(n_blocks))
        if self._maybe(0.15):
            extra_body = "".join(
                self._block(tag) for _ in range(self._chance.randint(1, 6))
            )
            section_tag = self._chance.choice(["section", "div"])
            advert = self._some({self._advert: 0.4})
            body = f"<{section_tag}>{body}</{section_tag}>{advert}<{section_tag}>{extra_body}</{section_tag}>"
        if self._maybe(0.4):
            body = self._box("content", body)
        tail = self._some({self._share: 0.3, self._related: 0.15})
        if self._style != "nameless":
            tail += self._some({self._footer: 0.15, self._comments: 0.2})
        if not has_container:
            return head + body + tail
        if title_tag == "h1" and self._maybe(0.1):
            return head + self._box("content", body + tail, "article")
        if title_tag == "h1" and self._maybe(0.3):
            head = self._box("header", head)
        before, after = (
            f"<hr>{self._text(1, 20)}<hr>" * self._maybe(0.1) for _ in range(2)
        )
        return before + self._box("content", head + body + tail, "article") + after

    def _block(self, tag: str) -> str:
        """Generate an article block. With tag "hr", paragraphs are plain text between ``<hr>``s."""
        kind = self._chance.choices(
            ["long", "short", "linked", "h2", "blockquote", "pre", "list", "table"],
            [20, 6, 4, 3, 1, 1, 2, 1],
        )[0]
        if kind == "list":
            block = f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._main(1, 15)}</li>')}</ul>"
        elif kind == "table":
            rows = self._repeat(
                2, 4, lambda: f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 9)}"
            )
            block = f"<table>{rows}</table>"
        elif kind == "linked":
            link = self._text(1, 12)
            suffix = self._text(1, 30) * (tag != "p" or self._maybe(0.7))
            self._main_blocks.append(f"{link} {suffix}".strip())
            block = f"<{tag}><a>{link}</a> {suffix}</{tag}>"
        else:
            text = self._main(1, 8) if kind in ("short", "h2") else self._main(8, 120)
            tag = tag if kind in ("long", "short") else kind
            block = f"<{tag}>{text}</{tag}>"
        insert_probs = {
            self._advert: 0.08,
            self._related: 0.03,
            self._form: 0.03,
            self._hidden: 0.03,
        }
        if self._style != "nameless":
            insert_probs |= {self._notice: 0.04, self._sidebar: 0.03, self._menu: 0.02}
        return block + self._some(insert_probs)

    def _header(self) -> str:
        tag = self._chance.choice(["h1", "div", "div"])
        title = (
            self._link()
            if self._style == "nameless" or self._maybe(0.6)
            else self._text(1, 3)
        )
        tagline = f"<p>{self._text(3, 12)}</p>" * self._maybe(0.5)
        return self._box("header", f"<{tag}>{title}</{tag}>{tagline}")

    def _menu(self) -> str:
        inline_links = self._repeat(3, 8, lambda: f"{self._link()} | ")
        return self._box("menu", inline_links if self._maybe(0.3) else self._links(2))

    def _notice(self) -> str:
        button = f"<button>{self._text(1, 2)}</button>" * self._maybe(0.6)
        return self._box("notice", self._loose(8, 50) + button)

    def _advert(self) -> str:
        is_link = self._style == "nameless" or self._maybe(0.4)
        return self._box("advert", self._link(12) if is_link else self._loose(3, 40))

    def _share(self) -> str:
        return self._box("share", self._repeat(2, 5, lambda: f"{self._link()} "))

    def _related(self) -> str:
        return self._box("related", f"<h3>{self._text(1, 3)}</h3>{self._links(9)}")

    def _sidebar(self) -> str:
        about = f"<h3>{self._text(1, 3)}</h3>" + self._repeat(
            1, 2, lambda: self._loose(8, 70)
        )
        return self._box(
            "sidebar", about * self._maybe(0.7) + self._links(5) * self._maybe(0.8)
        )

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 4)}</label><input><button>{self._text(1, 2)}</button>"
        form = f"<form>{self._loose(4, 25) * self._maybe(0.6)}{fields}</form>"
        return self._box("form", form) if self._style == "named" else form

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._link() if self._maybe(0.6) else self._text(1, 3)
            content = f"<div>{author}</div>" + self._loose(3, 110)
            if not show_author:
                return f"<p>{self._text(3, 110)}</p>"
            return (
                self._box("comments", content)
                if use_item_class
                else f"<div>{content}</div>"
            )

        # Anonymous comments are only distinguishable if markup or a headline identifies the article.
        article_is_marked = self._style != "nameless" or self._title_tag == "h1"
        show_author = not article_is_marked or self._maybe(0.7)
        use_item_class = self._maybe(0.6)
        thread = f"<h3>{self._text(1, 2)}</h3>" * self._maybe(0.7) + self._repeat(
            1, 7, generate_comment
        )
        return self._box("comments", thread)

    def _footer(self) -> str:
        return self._box(
            "footer", self._loose(3, 40) + self._links(2) * self._maybe(0.5)
        )

    def _hidden(self) -> str:
        tag = self._chance.choice(["div", "p"])
        return f"<{tag} hidden>{self._text(3, 60)}</{tag}>"

    def _box(self, hint: str, content: str, semantic_tag: str = "") -> str:
        tag = semantic_tag or _SEMANTIC_TAGS.get(hint)
        if tag and self._style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        tag = self._chance.choices(["div", "section"], [5, 1])[0]
        class_name = "" if self._style == "nameless" else self._name(hint)
        if class_name and "<" not in content and self._maybe(0.5):
            tag = self._chance.choice(["p", "p", "span", "figure", "h4"])
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _name(self, hint: str) -> str:
        return self._chance.choice(HINT_WORDS[hint].split())

    def _links(self, max_words: int) -> str:
        return f"<ul>{self._repeat(3, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int = 2) -> str:
        return f"<a>{self._text(1, max_words)}</a>"

    def _loose(self, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        return f"<p>{text}</p>" if self._maybe(0.6) else text

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_blocks.append(self._text(min_words, max_words))
        return self._main_blocks[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        )

    def _repeat(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, probabilities: dict) -> str:
        return "".join(
            generate() for generate, prob in probabilities.items() if self._maybe(prob)
        )

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
