"""Made-up web pages whose main text is known, to train the page classifier.

Layouts are drawn from names and structures that are common on the web: where
the article sits, what stands around and inside it, and how it is marked up.
The words carry no meaning.
"""

from __future__ import annotations

import random

MAIN_MARK = "\ue000"  # starts every piece of main text

_WRAPPERS = ["", "content", "container", "page", "wrapper", "site", "layout", "row", "main-wrapper", "inner", "col"]
_ARTICLES = ["article", "post", "entry", "story", "article-body", "post-content", "entry-content", "story-body",
             "content", "main", "text", "article__body", "body-copy", "blog-post", "news-text", "markdown", ""]
# What stands around or inside the article: tags, names, and how it is filled.
_FURNITURE = [
    (["nav", "div", "ul"], ["nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "topics", "tabs", ""], "links"),
    (["header", "div"], ["header", "masthead", "top", "site-header", "branding", "logo"], "short"),
    (["footer", "div"], ["footer", "site-footer", "copyright", "bottom", "legal", "colophon"], "short"),
    (["aside", "div", "section"], ["sidebar", "side", "widget", "related", "recommended", "more-stories", "trending",
                                   "popular", "read-more", "also"], "mixed"),
    (["div", "section", "aside"], ["notice", "cookie", "cookie-banner", "consent", "alert", "banner", "gdpr", "popup",
                                   "modal", "overlay", "paywall", "message"], "short"),
    (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion",
                                        "ad-slot", "banner-ad", "commercial"], "short"),
    (["form", "div"], ["form", "search", "newsletter", "subscribe", "signup", "login", "contact", "subscription"], "form"),
    (["div", "section", "ol", "ul"], ["comments", "comment", "comment-list", "discussion", "replies", "responses", "disqus",
                                      "reader-comments", "reviews", "thread"], "talk"),
    (["div", "ul", "p"], ["share", "social", "sharing", "tags", "toolbar", "buttons", "follow", "print"], "links"),
]
_FIXED_NAMES = {"nav", "header", "footer", "aside", "form"}


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choice("aeionrstlhdu") for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high))]
    for i in range(0, len(words), r.randint(5, 14)):
        words[i] = words[i].capitalize()
        if i:
            words[i - 1] += "."
    return " ".join(words) + r.choice([".", ".", ".", "", "!"])


def _named(r: random.Random, tag: str, name: str, inside: str) -> str:
    attribute = r.choice(["class", "class", "id"])
    return f'<{tag} {attribute}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"


def _links(r: random.Random) -> str:
    links = [f'<a href="/{i}">{_words(r, 1, 4)}</a>' for i in range(r.randint(2, 9))]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if r.random() < 0.7 else " | ".join(links)


def _furniture(r: random.Random, kinds: list[int]) -> str:
    tags, names, filling = _FURNITURE[r.choice(kinds)]
    tag, name = r.choice(tags), r.choice(names)
    if tag in _FIXED_NAMES and r.random() < 0.5:
        name = ""
    elif not name:
        tag = "nav"
    long = _words(r, 3, 40)
    if filling == "links":
        inside = _links(r)
    elif filling == "form":
        inside = f"<label>{_words(r, 1, 6)}</label><input><p>{_words(r, 2, 20)}</p>"
    elif filling == "talk":
        item = r.choice(["div", "li", "article"])
        inside = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(
            _named(r, item, r.choice(["comment", "reply", "comment-body", ""]), f"<p>{_words(r, 2, 90)}</p>")
            for _ in range(r.randint(1, 6)))
    elif filling == "mixed":
        inside = f"<h3>{_words(r, 1, 5)}</h3>" + r.choice([_links(r), f"<p>{long}</p>", f"<p>{long}</p>" + _links(r)])
    else:
        inside = r.choice([long, f"<p>{long}</p>", f"<p>{long}</p><p>{_words(r, 1, 12)}</p>"])
    return _named(r, tag, name, inside)


def _article(r: random.Random) -> str:
    def main(low: int, high: int) -> str:
        return MAIN_MARK + _words(r, low, high)

    parts = []
    for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
        kind = r.random()
        if kind < 0.8:
            parts.append(f"<p>{main(1, r.choice([4, 30, 80, 200]))}</p>")
        elif kind < 0.86:
            parts.append(f"<h2>{main(1, 8)}</h2>")
        elif kind < 0.91:
            parts.append("<ul>" + "".join(f"<li>{main(1, 15)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.94:
            parts.append(f"<blockquote><p>{main(4, 40)}</p></blockquote>")
        elif kind < 0.96:
            parts.append("<table>" + f"<tr><td>{main(1, 5)}</td><td>{main(1, 5)}</td></tr>" * r.randint(1, 3) + "</table>")
        elif kind < 0.98:
            parts.append(f"<div>{main(5, 60)}</div>")
        else:
            parts.append(f'<p>{main(3, 20)} <a href="/x">{_words(r, 1, 6)}</a> {_words(r, 1, 20)}</p>')
    for _ in range(r.choice([0, 0, 0, 1, 2])):
        parts.insert(r.randint(0, len(parts)), _furniture(r, [3, 4, 5, 6, 8]))
    if r.random() < 0.2:
        parts.append(_furniture(r, [7]))
    title = f"<h1>{main(2, 14)}</h1>" if r.random() < 0.8 else ""
    if title and r.random() < 0.2:
        title = f"<header>{title}</header>"
    tag = r.choice(["article", "article", "div", "main", "section"])
    name = r.choice(_ARTICLES) if tag != "article" or r.random() < 0.5 else ""
    return _named(r, tag, name or ("content" if tag == "div" else ""), title + "".join(parts))


def labelled_page(seed: int) -> str:
    """One page; pieces of main text start with MAIN_MARK."""
    r = random.Random(seed)
    before = [_furniture(r, [0, 1, 4, 5, 6, 8]) for _ in range(r.choice([0, 1, 2, 3]))]
    after = [_furniture(r, [2, 2, 3, 4, 5, 6, 7, 8]) for _ in range(r.choice([0, 1, 2, 3]))]
    body = "".join([*before, _article(r), *after])
    for _ in range(r.choice([0, 0, 1, 2])):
        body = _named(r, "div", r.choice(_WRAPPERS), body)
    return f"<html><head><title>{_words(r, 2, 8)}</title></head><body>{body}</body></html>"
