"""Web pages as sequences of text blocks, and made-up pages whose blocks are labelled."""

from __future__ import annotations

import random
import re
from html import unescape
from typing import NamedTuple

#: Elements that begin and end a block of text; all others stand within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without text for readers of the article: code, controls and the browser's title line.
HIDDEN_TAGS = frozenset("script style title textarea select button noscript template iframe svg math object canvas audio video".split())
#: Opening one of these ends an open one of its group.
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
#: Where such an implied end stops looking.
SCOPES = frozenset("ul ol menu dir dl table html".split())

# Quoted values may hold ">"; one that does not end soon is taken to lack its closing mark.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"""
    r"""(?P<rest>(?:[^>"']++|"[^"]{0,9999}+"|'[^']{0,9999}+')*+|[^>]*)(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile("[a-z]+")


class Block(NamedTuple):
    """A run of text between block tags."""

    text: str
    #: Open block elements from the outside in: tag name and the words of its class, id and role.
    path: tuple[tuple[str, ...], ...]
    #: Share of its characters that are links.
    linked: float


def split_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order: references decoded, white space joined, empty ones left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    link_size, links, at = 0, 0, 0

    def close() -> None:
        nonlocal link_size
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(stack), min(link_size / len(text), 1.0)))
        parts.clear()
        link_size = 0

    def leave(names: frozenset[str] | tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in scopes:
                return

    def read(text: str) -> None:
        nonlocal link_size
        parts.append(text)
        link_size += len(text) if links else 0

    while (start := html.find("<", at)) >= 0:
        tag = TAG.match(html, start)
        read(html[at : start if tag else start + 1])
        at = tag.end() if tag else start + 1
        if not tag:
            continue
        if tag["name"] is None:
            continue
        name, opens = tag["name"].lower(), not tag["end"]
        if name in HIDDEN_TAGS:
            if opens and not tag["rest"].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            parts.append(" ")
        elif name == "a":
            links = int(opens)
        elif name in ("br", "img"):
            parts.append(" ")
        elif name in BLOCK_TAGS:
            close()
            links = 0
            if not opens:
                leave((name,))
            elif name != "hr":
                leave(("p",), SCOPES | BLOCK_TAGS - {"p"})
                if name in CLOSED_BY:
                    leave(tuple(CLOSED_BY[name].split()), SCOPES)
                words = (w for m in NAMES.finditer(tag["rest"]) for w in WORD.findall("".join(filter(None, m.groups())).lower()))
                stack.append((name, *words))
    read(html[at:])
    close()
    return blocks


#: Marks blocks of the article in made-up pages; a private-use character that no page needs.
MARK = "\ue000"

# For the made-up pages: wrappers of the article and of everything else, with words that give the latter away.
ARTICLES = (
    "article|article|article|article class=post|main|main id=content|section class=article|div class=article-body|div class=post-content"
    "|div class=entry-content|div id=content|div class=story|div class=main-text|div itemprop=articleBody|div|td"
).split("|")
OTHERS = {
    "menu": ("nav|nav class=menu|div class=navigation|div id=menu|ul class=nav|div class=breadcrumbs|div class=topbar|div", "Home About Contact News Login Menu Search Products Next Previous"),
    "header": ("header|header class=site-header|div id=header|div class=masthead|div class=branding", "Welcome Official Site Home of"),
    "advert": ("div class=ad|div class=ad|div class=advert|aside class=sponsored|div id=banner-ad|div class=promo|section class=ads", "Sponsored Advertisement Buy now Offer Sale"),
    "sidebar": ("aside|aside class=sidebar|div class=sidebar|div id=sidebar|div class=widget|section class=related|div class=recommended", "Related Popular More Read also Latest Tags"),
    "notice": ("div class=notice|div class=cookie-notice|div id=consent|div class=alert|section class=banner|div class=popup|div role=alert|div class=newsletter", "We use cookies Accept privacy settings Subscribe newsletter Notice"),
    "form": ("form|form class=search|form id=signup|div class=form|div class=contact-form|div class=login", "Email Name Password Submit Search Sign up required"),
    "comments": ("section id=comments|div class=comments|div id=disqus|ol class=commentlist|div class=comment-list|section class=reviews|article class=comment|div class=discussion|div class=responses", "Comments Reply says posted wrote Like Report ago"),
    "footer": ("footer|footer|footer class=site-footer|div id=footer|div class=footer|div class=copyright|div class=legal", "© Copyright All rights reserved Terms Privacy Imprint"),
}
SYLLABLES = "an ba co de er fi ga ho in jo ka le mi no on pa qu re sa th ul ve wo ya zu é ß ñ ка мо 山 の".split()


class PageMaker:
    """Makes up pages of many layouts in which blocks of the article begin with ``MARK``."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        many = self.rng.randint(low, high)
        text = " ".join("".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(many))
        return text.capitalize() + self.rng.choice([".", ".", ".", ".", "", "?", ":"])

    def wrap(self, tag: str, inside: str) -> str:
        name, _, names = tag.partition(" ")
        key, _, value = names.partition("=")
        if not names and self.rng.random() < 0.3:  # names that say nothing
            key, value = "class", self.rng.choice(["wrap", "col", "row", "box", "inner", "css", "x"])
        return f"<{name} {key}='{value}'>{inside}</{name}>" if key else f"<{name}>{inside}</{name}>"

    def article(self) -> str:
        rng = self.rng
        parts = [f"<h1>{MARK}{self.words(1, 12)}</h1>"] * (rng.random() < 0.8)
        loose = rng.random() < 0.3  # paragraphs that are not closed
        for _ in range(int(rng.choice([1, 2, 4, 8, 12, 20, 60]) * rng.uniform(0.5, 1.5)) or 1):
            text = MARK + self.words(1, rng.choice([2, 12, 40]))
            kind = rng.random()
            if kind < 0.8:
                text = f"<b>{text}<br>" if loose and rng.random() < 0.3 else text
                text = text + f" <a href='/x'>{self.words(1, 3)}</a>" if rng.random() < 0.1 else text
                parts.append(f"<p>{text}" + "</p>" * (not loose))
            elif kind < 0.86:
                parts.append(f"<h{rng.choice('23')}>{text}</h2>")
            elif kind < 0.92:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.words(1, 10)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
            elif kind < 0.96:
                parts.append(f"<{(tag := rng.choice(['blockquote', 'pre', 'div', 'figcaption']))}>{text}</{tag}>")
            elif kind < 0.98:
                parts.append(self.other(rng.choice(["advert", "sidebar", "notice", "form"])))
            else:
                parts.append(f"<table><tr><td>{text}</td><td>{MARK}{self.words(1, 3)}</td></tr></table>")
        return self.wrap(rng.choice(ARTICLES), "".join(parts))

    def other(self, kind: str) -> str:
        rng = self.rng
        tags, cues = OTHERS[kind]
        tag, cues = rng.choice(tags.split("|")), cues.split()
        parts = []
        if kind in ("menu", "sidebar") and rng.random() < 0.85:
            items = [rng.choice(cues) if rng.random() < 0.3 else self.words(1, 4).strip(".?:") for _ in range(rng.randint(2, 9))]
            parts.append("<ul>" + "".join(f"<li><a href='/x'>{x}</a></li>" for x in items) + "</ul>")
        if kind not in ("menu",) and (rng.random() < 0.8 or not parts):
            for _ in range(rng.randint(1, 8 if kind == "comments" else 2)):
                text = self.words(1, rng.choice([6, 25]))
                text = f"{' '.join(rng.sample(cues, 2))} {text}" if rng.random() < 0.6 or tag in ("div", "aside") else text
                parts.append(rng.choice(["<p>{}</p>", "<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>"]).format(text))
        return self.wrap(tag, "".join(parts) or rng.choice(cues))

    def page(self) -> str:
        rng = self.rng
        before = [self.other(x) for x in ("notice", "header", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
        after = [self.other(x) for x in ("sidebar", "advert", "form", "comments", "notice", "footer") if rng.random() < 0.45]
        rng.shuffle(before)
        inside = "".join([*before, self.article(), *after])
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{self.wrap('div', inside) if rng.random() < 0.4 else inside}</body></html>"
