"""Labelled pages to learn page layout from, put together from invented building blocks."""

from __future__ import annotations

import random

# Names that sites give to the element around the main text, and to what surrounds it.
MAIN = ["article", "main", "content", "post", "entry", "story", "body", "text", "page", "article-body", "post-content",
        "entry-content", "main-content", "story-body", "blog-post", "markdown", "prose"]
OTHER = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "topnav", "navigation", "tabs", "pagination", "toc"],
    "header": ["header", "masthead", "site-header", "banner", "top-bar", "logo", "branding", "hero-links"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
    "aside": ["sidebar", "aside", "widget", "related", "recommended", "promo", "author-box", "trending", "popular"],
    "form": ["form", "search", "newsletter", "subscribe", "login", "signup", "contact-form"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promoted", "banner-ad"],
    "notice": ["cookie", "cookies", "notice", "consent", "gdpr", "alert", "popup", "modal", "privacy", "overlay"],
    "comments": ["comments", "comment", "replies", "disqus", "discussion", "responses", "comment-list", "reader-comments"],
    "share": ["share", "social", "share-buttons", "tags", "meta", "byline-links"],
}
TAG_OF = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}
WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they".split()


def labelled_page(rng: random.Random) -> str:
    """A page whose elements carry ``data-main="1"`` (main text) or ``"0"`` (anything else)."""
    def sentence(low, high):
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize() + rng.choice([".", ".", ".", ""])

    def named(tag, names, label, inner):
        how = rng.choice(["class", "class", "id"])
        name = "" if rng.random() < 0.2 and tag != "div" else f' {how}="{rng.choice(names)}"'
        return f'<{tag}{name} data-main="{label}">{inner}</{tag}>'

    def part(tag, label, low, high, link=False):
        text = sentence(low, high)
        return f'<{tag} data-main="{label}">{f"<a href=x>{text}</a>" if link else text}</{tag}>'

    def other(kind):
        tag = TAG_OF.get(kind, "div") if rng.random() < 0.6 else "div"
        if kind in ("nav", "share") or rng.random() < 0.3:
            inner = '<ul data-main="0">' + "".join(part("li", 0, 1, 3, True) for _ in range(rng.randint(2, 8))) + "</ul>"
        elif kind == "comments":
            inner = "".join(named("div", OTHER[kind], 0, part("p", 0, 3, 40)) for _ in range(rng.randint(1, 4)))
        else:
            inner = rng.choice([sentence(2, 20), part("p", 0, 2, 20), part(rng.choice(["h1", "h2", "h3"]), 0, 1, 4) + part("p", 0, 3, 40)])
        return named(tag, OTHER[kind], 0, inner)

    main = [part(rng.choice(["h1", "h2"]), 1, 2, 10)]
    for _ in range(rng.randint(1, 8)):
        main.append(rng.choices([part("p", 1, 1, 90), part("h2", 1, 1, 8), part("blockquote", 1, 5, 40), part("pre", 1, 3, 30),
                                 '<ul data-main="1">' + part("li", 1, 1, 20) * 3 + "</ul>",
                                 '<table data-main="1"><tr data-main="1">' + part("td", 1, 1, 5) * 3 + "</tr></table>",
                                 named("div", ["section", "row", "block"], 1, part("p", 1, 5, 60)),
                                 other(rng.choice(["ad", "share", "aside"]))], [12, 2, 1, 1, 2, 1, 1, 1])[0])
    if rng.random() < 0.3:
        main.append(other("comments"))
    core = named(rng.choice(["article", "main", "div", "div", "section"]), MAIN, 1, "".join(main))
    kinds = rng.sample(sorted(OTHER), rng.randint(2, 7))
    cut = rng.randint(0, len(kinds))
    body = "".join(map(other, kinds[:cut])) + core + "".join(map(other, kinds[cut:]))
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "container", "layout", "site"])}">{body}</div>'
    return f"<html><body>{body}</body></html>"


def labelled_pages(count: int = 3000) -> list[str]:
    """The same pages at every call."""
    rng = random.Random(7)
    return [labelled_page(rng) for _ in range(count)]
