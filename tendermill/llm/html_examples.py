"""Synthetic pages with known main text, for training the extractor when no labelled data exists.

The layouts vary in which signal identifies the article: semantic elements, descriptive class names,
or text structure alone. The words are random because no feature depends on their content.
"""

from collections.abc import Iterator
from random import Random

from tendermill.llm.html_nodes import HINTS


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic (HTML, main text) pairs."""
    rng = Random(seed)
    for _ in range(count):
        builder = _PageBuilder(rng)
        yield builder.page(), "\n".join(builder.main_blocks)


class _PageBuilder:
    """Builds one random page and records its article's text blocks."""

    def __init__(self, rng: Random):
        self.random = rng
        self.main_blocks: list[str] = []
        self.semantic = rng.choice([0, 0, 0.7, 1])
        self.named = rng.choice([0, 0.7, 1, 1])
        self.paragraph_words = rng.choice([4, 15, 40, 40, 80, 150])

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, median_words: float) -> str:
        count = 1 + int(median_words * self.random.lognormvariate(0, 0.7))
        return self.random.randbytes(3 * count).hex(" ", 3)

    def box(self, content: str, tag: str = "div", hint: str | None = None) -> str:
        class_name = (
            self.random.choice(HINTS[hint].split())
            if hint and self.maybe(self.named)
            else "x"
        )
        tag = tag if self.maybe(self.semantic) else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def line(
        self, median_words: float, tags: tuple[str, ...] = ("p", "div", "span")
    ) -> str:
        tag = self.random.choice(tags)
        return f"<{tag}>{self.words(median_words)} {self.link(1) * self.maybe(0.3)}</{tag}>"

    def link(self, median_words: float) -> str:
        return f'<a href="/">{self.words(median_words)}</a>'

    def links(self, median_words: float) -> str:
        if self.maybe(0.3):
            return self.some(lambda: f"{self.link(median_words)} | ", 2, 8)
        return (
            f"<ul>{self.some(lambda: f'<li>{self.link(median_words)}</li>', 2, 6)}</ul>"
        )

    def caption(self) -> str:
        return self.line(2, ("h2", "h3")) * self.maybe(0.5)

    def menu(self) -> str:
        return self.box(self.links(1), "nav", "furniture")

    def masthead(self) -> str:
        site_name = self.line(2, ("h1", "div", "p", "span"))
        extras = self.line(7) * self.maybe(0.4) + self.menu() * self.maybe(0.5)
        return self.box(site_name + extras, "header", "furniture")

    def notice(self) -> str:
        content = self.some(lambda: self.line(self.random.choice([6, 15, 35])), 1, 2)
        return self.box(
            content, self.random.choice(["div", "div", "aside", "form"]), "promotion"
        )

    def teasers(self) -> str:
        teasers = self.some(
            lambda: self.box(f"<h3>{self.link(6)}</h3>{self.line(20)}"), 1, 3
        )
        content = self.random.choice(
            [teasers, self.links(6), self.line(40) + self.links(3)]
        )
        hint = self.random.choice(["furniture", "promotion"])
        return self.box(self.caption() + content, "aside", hint)

    def comments(self) -> str:
        def build_comment() -> str:
            median_words = self.random.choice([12, 50])
            text = self.some(lambda: self.line(median_words, ("p", "p", "span")), 1, 2)
            body = self.box(text, hint="main") if self.maybe(0.15) else text
            return (
                self.box(self.line(1) * has_author + body, tag, hint)
                if has_wrapper
                else text
            )

        has_author = self.maybe(0.6)
        has_wrapper = self.maybe(0.85)
        tag = self.random.choice(["div", "article", "li"])
        hint = None if tag == "li" else "discussion"
        return self.box(
            self.caption() + self.some(build_comment, 1, 6), "section", "discussion"
        )

    def footer(self) -> str:
        content = self.links(1) * self.maybe(0.4) + self.some(
            lambda: self.line(14), 1, 2
        )
        return self.box(content, "footer", "furniture")

    def main_block(self, tag: str, median_words: float) -> str:
        words = self.words(median_words).split()
        self.main_blocks.append(" ".join(words))
        if self.maybe(0.25):
            start = self.random.randrange(len(words))
            link_span = slice(start, start + self.random.choice([1, 3, 8]))
            words[link_span] = [f'<a href="/">{" ".join(words[link_span])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def main_part(self, paragraph_tag: str) -> str:
        weights = dict(
            paragraph=24, short=4, heading=3, list=2, quote=2, table=1, aside=2
        )
        match self.random.choices(list(weights), list(weights.values()))[0]:
            case "short":
                return self.main_block(paragraph_tag, 2)
            case "heading":
                return self.main_block("h2", 4)
            case "list":
                return f"<ul>{self.some(lambda: self.main_block('li', 8), 2, 4)}</ul>"
            case "quote":
                outer, inner = self.random.choice(
                    [("blockquote", "p"), ("figure", "figcaption")]
                )
                return f"<{outer}>{self.main_block(inner, 20)}</{outer}>"
            case "table":
                rows = (
                    self.some(lambda: self.main_block("td", 2), 2, 2) for _ in range(2)
                )
                return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
            case "aside" if self.named == 1:
                return self.random.choice([self.notice, self.teasers])()
            case "aside" if self.semantic == 1:
                return self.box(
                    self.line(20), self.random.choice(["aside", "form", "footer"])
                )
        return self.main_block(paragraph_tag, self.paragraph_words)

    def article(self) -> str:
        title = (
            self.main_block("h1" if self.maybe(0.85) else "h2", 6)
            if self.maybe(0.9)
            else ""
        )
        if self.semantic == 1 and self.maybe(0.2):
            title = f"<header>{title}</header>"
        paragraph_tag = "p" if self.maybe(0.85) else "div"

        def build_section() -> str:
            opening = self.main_block(paragraph_tag, self.paragraph_words)
            return opening + self.some(
                lambda: self.main_part(paragraph_tag), 0, max_parts
            )

        max_parts = self.random.choice([1, 4, 8, 8, 25])
        if self.maybe(0.15):
            body = self.some(lambda: self.box(build_section(), "section"), 2, 3)
        else:
            body = (
                self.box(build_section(), hint="main")
                if self.maybe(0.3)
                else build_section()
            )
        # Only class names distinguish these elements from the enclosing article.
        extras = [self.menu] + [self.comments, self.footer, self.teasers] * (
            self.named == 1
        )
        boilerplate = self.random.choice(extras)() * self.maybe(0.25)
        if self.maybe(0.08):
            return title + body
        return self.box(
            title + body + boilerplate, "article" if self.maybe(0.7) else "main", "main"
        )

    def page(self) -> str:
        def sample_parts(*candidates: tuple) -> str:
            return "".join(
                factory() for factory, prob in candidates if self.maybe(prob)
            )

        if self.maybe(0.06):
            return self.article()
        content = sample_parts((self.menu, 0.2)) + self.article()
        content += sample_parts(
            (self.notice, 0.2), (self.teasers, 0.3), (self.comments, 0.45)
        )
        if self.maybe(0.4):
            content = self.box(content, "main", "main")
        columns = (
            sample_parts((self.teasers, 0.2)),
            content,
            sample_parts((self.teasers, 0.35)),
        )
        content = "".join(columns)
        if self.maybe(0.08):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        header = sample_parts((self.notice, 0.25), (self.masthead, 0.55))
        header += sample_parts((self.menu, 0.7), (self.notice, 0.35))
        page = header + content + sample_parts((self.notice, 0.2), (self.footer, 0.85))
        while self.maybe(0.35):
            page = self.box(
                page, hint=self.random.choice([None, None, "main", "furniture"])
            )
        return f"<html><body>{page}</body></html>"
