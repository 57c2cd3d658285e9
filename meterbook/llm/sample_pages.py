"""Made-up web pages with known main text, to train the text extraction on.

Every page is put together at random from the parts that real pages have: an
article with headings, paragraphs, lists, tables, quotes and captions, and around
or inside it menus, headers, footers, sidebars, notices, adverts, forms, share
links and reader comments. The words are invented, so that only structure can be
learned. Some pages lack end tags, some have no article.
"""

from __future__ import annotations

import random
from collections.abc import Callable

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zan ter lin gor".split()

# Class and id words by what they mark.
ARTICLE = "article post entry story content main body text single hentry markdown prose blog news bodytext maintext".split()
LAYOUT = "wrapper container page site layout row column columns grid outer inner root app center wrap primary section".split()
MENU = "nav menu navbar navigation breadcrumb breadcrumbs toc tabs links pagination pager skip sitemap dropdown categories".split()
HEADER = "header masthead banner top topbar logo brand head tagline".split()
FOOTER = "footer copyright colophon bottom legal foot imprint".split()
SIDEBAR = "sidebar aside widget related recommended popular trending rail archive tags more teaser latest".split()
NOTICE = "cookie cookies consent gdpr notice alert popup modal overlay paywall message warning announcement toast".split()
ADVERT = "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense promoted commercial".split()
FORM = "form search newsletter subscribe login signup register contact survey poll".split()
COMMENTS = "comment comments disqus replies reply respond discussion reader readers feedback responses commentlist".split()
SHARE = "share social sharing follow buttons tools".split()


class PageMaker:
    """Writes one page and notes the lines of its main text."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.lines: list[str] = []
        self.tidy = self.draw.random() < 0.8

    def words(self, least: int, most: int) -> str:
        draw = self.draw
        made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(round(least * (most / least) ** draw.random()))]
        return " ".join(made).capitalize() + draw.choice([".", ".", ".", "", "!", "?"])

    def name(self, words: list[str]) -> str:
        """Attributes that hold one of the words, often among others without a meaning."""
        draw = self.draw
        parts = [draw.choice(words)]
        if draw.random() < 0.5:
            parts.insert(draw.randint(0, 1), draw.choice(["box", "area", "x1", "js", "col", "item", "list", "block", "wide", *words]))
        joined = draw.choice(["-", "_", " "]).join(parts)
        return f' {draw.choice(["class", "class", "id"])}="{joined}"'

    def tag(self, tag: str, inside: str, attributes: str = "") -> str:
        end = "" if not self.tidy and tag in ("p", "li", "td", "tr") and self.draw.random() < 0.5 else f"</{tag}>"
        return f"<{tag}{attributes}>{inside}{end}"

    def line(self, tag: str, least: int, most: int) -> str:
        """A block of main text."""
        text = self.words(least, most)
        self.lines.append(text)
        if self.draw.random() < 0.2:
            first, _, rest = text.partition(" ")
            text = f"<{(inline := self.draw.choice(['b', 'em', 'a href=x', 'span']))}>{first}</{inline.split()[0]}> {rest}"
        return self.tag(tag, text)

    def article_part(self) -> str:
        kind = self.draw.random()
        if kind < 0.72:
            return self.line("p", 1, 150)
        if kind < 0.80:
            return self.line(self.draw.choice(["h2", "h3", "h4"]), 1, 8)
        if kind < 0.86:
            return self.tag(self.draw.choice(["ul", "ol"]), "".join(self.line("li", 1, 20) for _ in range(self.draw.randint(1, 6))))
        if kind < 0.90:
            return self.tag("blockquote", self.line("p", 3, 40))
        if kind < 0.93:
            return self.tag("figure", "<img src=x>" + self.line("figcaption", 2, 15))
        if kind < 0.96:
            return self.tag("table", "".join(self.tag("tr", self.line("td", 1, 4) + self.line("td", 1, 4)) for _ in range(3)))
        return self.line(self.draw.choice(["pre", "div"]), 3, 60)

    def article(self) -> str:
        draw = self.draw
        inside = self.line("h1", 2, 10) if draw.random() < 0.8 else ""
        if inside and draw.random() < 0.2:
            inside = self.tag("header", inside)
        parts = [self.article_part() for _ in range(round(30 ** draw.random()))]
        for _ in range(draw.choice([0, 0, 0, 1, 2])):
            parts.insert(draw.randint(0, len(parts)), self.extra(draw.choice([self.advert, self.share, self.sidebar, self.form, self.notice, self.comments])))
        inside += "".join(parts)
        if draw.random() < 0.3:
            inside = self.tag("div", inside, self.name(ARTICLE))
        kind = draw.random()
        if kind < 0.5:
            return self.tag("article", inside, self.name(ARTICLE) if draw.random() < 0.4 else "")
        if kind < 0.6:
            return self.tag("main", inside, self.name(ARTICLE) if draw.random() < 0.4 else "")
        if kind < 0.95:
            return self.tag(draw.choice(["div", "div", "section", "td"]), inside, self.name(ARTICLE))
        return inside

    def extra(self, part: Callable[[], str]) -> str:
        """A part whose text is no main text."""
        kept = list(self.lines)
        made = part()
        self.lines = kept
        return made

    def marked(self, tags: list[str], words: list[str], inside: str) -> str:
        tag = self.draw.choice(tags)
        return self.tag(tag, inside, self.name(words) if tag in ("div", "section", "ul", "p") or self.draw.random() < 0.5 else "")

    def link_list(self) -> str:
        return self.tag("ul", "".join(self.tag("li", f'<a href="/x">{self.words(1, 5)}</a>') for _ in range(self.draw.randint(1, 9))))

    def menu(self) -> str:
        return self.marked(["nav", "nav", "div"], MENU, self.link_list() if self.draw.random() < 0.7 else f"<a href=x>{self.words(1, 3)}</a> " * 3)

    def header(self) -> str:
        return self.marked(["header", "div"], HEADER, self.tag(self.draw.choice(["div", "h1", "p"]), self.words(1, 8)) + self.draw.choice(["", self.menu()]))

    def footer(self) -> str:
        text = self.draw.choice(["&copy; ", ""]) + self.words(1, 40)
        return self.marked(["footer", "footer", "div"], FOOTER, self.draw.choice([text, self.tag("p", text), self.link_list() + text]))

    def sidebar(self) -> str:
        inside = self.tag("h3", self.words(1, 4)) + self.draw.choice([self.link_list(), self.tag("p", self.words(5, 60))])
        return self.marked(["aside", "div"], SIDEBAR, inside)

    def notice(self) -> str:
        return self.marked(["div", "div", "dialog"], NOTICE, self.draw.choice([self.words(3, 60), self.tag("p", self.words(3, 60)) + "<button>x</button>"]))

    def advert(self) -> str:
        return self.marked(["div", "div", "aside", "p"], ADVERT, self.words(1, 60))

    def form(self) -> str:
        inside = self.draw.choice([self.words(1, 6), self.tag("p", self.words(3, 30))]) + "<input name=q>"
        return self.draw.choice([self.tag("form", inside), self.marked(["div"], FORM, self.tag("form", inside)), self.marked(["div"], FORM, inside)])

    def share(self) -> str:
        return self.marked(["div", "ul"], SHARE, f"<a href=x>{self.words(1, 2)}</a> " * self.draw.randint(1, 5))

    def comments(self) -> str:
        one = lambda: self.marked(["div", "article", "section"], COMMENTS, self.tag("p", self.words(1, 120)))
        each = "".join(self.draw.choice([one(), self.tag("li", self.tag("p", self.words(1, 120)))]) for _ in range(self.draw.randint(1, 5)))
        return self.tag(self.draw.choice(["div", "section", "ol"]), self.tag("h3", self.words(1, 3)) + each, self.name(COMMENTS))

    def page(self) -> tuple[str, str]:
        """The page and its main text, one line for each block."""
        draw = self.draw
        before = [self.extra(f) for f in (self.header, self.menu, self.notice, self.advert, self.form, self.sidebar) if draw.random() < 0.4]
        draw.shuffle(before)
        body = self.article() if draw.random() < 0.95 else ""
        beside = [self.extra(f) for f in (self.sidebar, self.comments, self.share, self.advert) if draw.random() < 0.3]
        after = [self.extra(f) for f in (self.comments, self.sidebar, self.form, self.footer, self.notice) if draw.random() < 0.4]
        body = "".join([body, *beside])
        named = draw.choice([0, 0.7, 1])
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2, 2, 6, 20]) if self.lines else 0):
            body = self.tag(draw.choice(["div", "div", "div", "main"] if named else ["div"]), body, self.name(LAYOUT) if draw.random() < named else "")
        page = "".join([*before, body, *after])
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{page}</body></html>", "\n".join(self.lines)


def labelled_pages(count: int, first: int = 0) -> list[tuple[str, str]]:
    """Pages with their main text; the same numbers give the same pages."""
    return [PageMaker(seed).page() for seed in range(first, first + count)]
