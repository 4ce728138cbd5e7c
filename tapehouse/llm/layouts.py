"""Synthetic page layouts with known main text, used to train the extractor on designs that crawls leave unlabelled.

A layout identifies its sections with semantic tags, descriptive class names, or neither. Only text length matters, so
the main text is filled with one letter and all other text with another.
"""

from __future__ import annotations

import random

from tapehouse.llm.dom import CONTENT_TOKENS, BOILERPLATE_TOKENS

MAIN_LETTER, OTHER_LETTER = "m", "o"


def draw_layout(seed: int) -> str:
    return _LayoutGenerator(random.Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self.uses_tables = rng.random() < 0.15

    def page(self) -> str:
        header_parts = self.some(self.masthead, self.menu, self.notice)
        side_parts = self.some(self.sidebar, self.comments, self.form, self.notice)
        split_idx = self.rng.randint(0, len(side_parts)) // 2
        content = self.arranged(
            [*side_parts[:split_idx], self.article(), *side_parts[split_idx:]]
        )
        if self.rng.random() < 0.5:
            content = self.named(content, "main", CONTENT_TOKENS)
        footer = self.furniture(
            self.other(30, 160) + "".join(self.some(self.links)), "footer"
        )
        body = self.arranged(
            [*header_parts, content, footer * (self.rng.random() < 0.8)]
        )
        for _ in range(self.rng.randint(0, 2)):
            body = (
                self.furniture(body, "form")
                if self.rng.random() < 0.1
                else self.unnamed(body)
            )
        return f"<html><body>{body}</body></html>" if self.rng.random() < 0.9 else body

    def arranged(self, parts: list[str]) -> str:
        if self.uses_tables:
            return (
                "<table><tr>"
                + "".join(f"<td>{part}</td>" for part in parts)
                + "</tr></table>"
            )
        return "".join(parts)

    def article(self) -> str:
        min_paragraphs = 3 if self.naming == "none" else 1
        parts = [
            self.paragraph()
            for _ in range(
                self.rng.choice([min_paragraphs, min_paragraphs + 1, 5, 8, 16])
            )
        ]
        if self.rng.random() < 0.15:
            parts = [self.main(5, self.rng.choice([100, 900])) + "<br>" for _ in parts]
        extras = self.some(
            self.subheading,
            self.listing,
            self.quotation,
            self.table,
            self.remark,
            chance=0.3,
        )
        extras += self.some(
            self.pointer, self.insert, self.form, self.hidden, chance=0.25
        )
        for extra in extras:
            parts.insert(self.rng.randint(1, len(parts)), extra)
        if self.rng.random() < 0.3:
            size = self.rng.choice([1, 3, len(parts)])
            parts = [
                self.unnamed("".join(parts[start : start + size]))
                for start in range(0, len(parts), size)
            ]
        if self.naming != "none" and self.rng.random() < 0.3:
            parts.append(self.labelled(self.replies(), BOILERPLATE_TOKENS))
        title = f"<h1>{self.main(8, 80)}</h1>" * (self.rng.random() < 0.85)
        if self.naming != "none" and self.rng.random() < 0.2:
            title = self.named(title, "header", ["entry-header"])
        return self.named(
            title + "".join(parts),
            self.rng.choice(["article", "article", "main"]),
            CONTENT_TOKENS,
        )

    def paragraph(self) -> str:
        link = f' <a href="/">{self.main(5, 30)}</a> {self.main(5, 200)}' * (
            self.rng.random() < 0.3
        )
        tag = "p" if self.rng.random() < 0.85 else "div"
        return (
            f"<{tag}>{self.main(20, self.rng.choice([150, 600, 2_500]))}{link}</{tag}>"
        )

    def subheading(self) -> str:
        return f"<h2>{self.main(5, 60)}</h2>"

    def listing(self) -> str:
        return (
            "<ul>"
            + "".join(
                f"<li>{self.main(3, 120)}</li>" for _ in range(self.rng.randint(2, 5))
            )
            + "</ul>"
        )

    def quotation(self) -> str:
        return f"<blockquote>{self.paragraph()}</blockquote>"

    def table(self) -> str:
        return (
            "<table>"
            + f"<tr><td>{self.main(1, 30)}<td>{self.main(1, 9)}"
            * self.rng.randint(1, 3)
            + "</table>"
        )

    def remark(self) -> str:
        return self.rng.choice([f"<p>{self.main(1, 15)}</p>", self.main(10, 400)])

    def pointer(self) -> str:
        return f'<p>{self.main(2, 30)} <a href="/">{self.main(10, 80)}</a></p>'

    def insert(self) -> str:
        if self.naming == "none":
            return self.unnamed(self.links())
        inner_html = self.rng.choice(
            [self.links(), self.other(10, 300), f"<p>{self.other(10, 600)}</p>"]
        )
        return self.named(inner_html, "aside", BOILERPLATE_TOKENS)

    def hidden(self) -> str:
        tag = self.rng.choice(["p", "span", "div", "ul"])
        return f"<{tag} hidden>{self.other(5, 200)}</{tag}>"

    def masthead(self) -> str:
        return self.named(
            f"<h1>{self.other(5, 40)}</h1>" + "".join(self.some(self.menu)),
            "header",
            ["site-header"],
        )

    def menu(self) -> str:
        return self.furniture(self.links(), "nav")

    def notice(self) -> str:
        return self.furniture(
            self.rng.choice(["{}", "<p>{}</p>"]).format(self.other(10, 200)), "dialog"
        )

    def sidebar(self) -> str:
        teaser = f'<a href="/">{self.other(15, 60)}</a><p>{self.other(20, 200)}</p>'
        teasers = self.named(teaser, "article", CONTENT_TOKENS) * self.rng.randint(0, 3)
        return self.furniture(
            f"<h3>{self.other(5, 25)}</h3>{self.links()}{teasers}", "aside"
        )

    def comments(self) -> str:
        return self.furniture(self.replies(), "aside")

    def replies(self) -> str:
        max_chars, max_replies = (200, 5) if self.naming == "none" else (900, 12)
        author = f'<a href="/">{self.other(5, 20)}</a>' * (
            self.naming == "none" or self.rng.random() < 0.6
        )
        replies = [
            self.unnamed(f"{author}<p>{self.other(10, max_chars)}</p>")
            for _ in range(self.rng.randint(1, max_replies))
        ]
        return f"<h3>{self.other(5, 20)}</h3>" + "".join(replies)

    def form(self) -> str:
        return f"<form><p>{self.other(10, 120)}</p><input><button>{self.other(3, 12)}</button></form>"

    def links(self) -> str:
        links = [
            f'<a href="/">{self.other(3, 30)}</a>'
            for _ in range(self.rng.randint(2, 6))
        ]
        return self.rng.choice(
            [" ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>"]
        )

    def furniture(self, inner_html: str, tag: str) -> str:
        """Wrap a boilerplate section. Even pages with descriptive markup leave some of these unlabelled."""
        return (
            self.unnamed(inner_html)
            if self.rng.random() < 0.2
            else self.named(inner_html, tag, BOILERPLATE_TOKENS)
        )

    def named(self, inner_html: str, tag: str, class_tokens) -> str:
        if self.naming == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            self.labelled(inner_html, class_tokens)
            if self.naming == "classes"
            else self.unnamed(inner_html)
        )

    def labelled(self, inner_html: str, class_tokens) -> str:
        return f'<div class="{self.rng.choice(class_tokens)} {self.meaningless()}">{inner_html}</div>'

    def unnamed(self, inner_html: str) -> str:
        return f'<div class="{self.meaningless()}">{inner_html}</div>'

    def meaningless(self) -> str:
        return "".join(self.rng.choices("bcdfgkqxz", k=self.rng.choice([0, 3])))

    def some(self, *builders, chance: float = 0.5) -> list[str]:
        return [builder() for builder in builders if self.rng.random() < chance]

    def main(self, min_chars: int, max_chars: int) -> str:
        return MAIN_LETTER * self.rng.randint(min_chars, max_chars)

    def other(self, min_chars: int, max_chars: int) -> str:
        return OTHER_LETTER * self.rng.randint(min_chars, max_chars)
