"""Extract the main text of web pages with a graphical model over the page tree.

Each block element is main text or not.  What it looks like speaks for one or the other, and so
does its parent.  Messages go up and then down the tree (sum-product), which gives every block
its exact marginal probability under the model; blocks of main text are joined in page order.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.example_pages import labelled_pages
from clicklog.sources.tables import read_table

# A quote opens a value right after an equals sign only; anywhere else it is a character like others.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|<[!?][^>]*>""", re.S)
# A whole attribute at a time, so that nothing inside a value passes for a name.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?|"[^"]*"|'[^']*'""")
SPACE = re.compile(r"[ \t\n\r\f\v ]+")
# Elements whose content is never text of the page.
SILENT = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "textarea", "select", "button",
          "object", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"html", "body", "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "li",
          "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# An opening tag ends an open element of these kinds, looked for up to the enclosing container.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Block:
    __slots__ = ("tag", "parent", "clues", "label", "texts", "chars", "linked", "hidden")

    def __init__(self, tag: str, parent: int, names: dict[str, str]):
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
            names.get(k, "") for k in ("class", "id", "role"))).lower())
        self.tag, self.parent, self.clues = tag, parent, tuple(sorted({f".{w}" for w in words}))
        self.label, self.hidden = names.get("data-main"), "hidden" in names
        self.texts: list[tuple[int, str]] = []
        self.chars = self.linked = 0


def read_page(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The block elements, parents first, and the text runs (block, text) in page order."""
    blocks, runs = [Block("html", -1, {})], []
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements, each with the block its text belongs to
    current: list[str] = []
    at = links = 0

    def end_run():
        text = SPACE.sub(" ", html.unescape("".join(current))).strip()
        if text:
            runs.append((stack[-1][1], text))
        current.clear()

    def close(tag, within=()):
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in within:
                return
            if stack[depth][0] == tag or isinstance(tag, set) and stack[depth][0] in tag:
                if any(t in BLOCKS for t, _ in stack[depth:]):
                    end_run()
                del stack[depth:]
                return

    while True:
        found = TOKEN.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            current.append(text)
            own = blocks[stack[-1][1]]
            own.chars += len(text)
            own.linked += len(text) * (links > 0)
        if not found:
            end_run()
            return blocks, runs
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            links -= tag == "a" and links > 0
            close(tag)
            continue
        if tag in SILENT:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        if tag in VOID:
            if tag == "hr":
                end_run()
            elif tag == "br":
                current.append(" ")
            continue
        if tag in BLOCKS:
            end_run()
            close("p", {"table", "td", "th", "button"}) if tag not in ("tbody", "thead", "tfoot") else None
            if tag in ENDS:
                close(*ENDS[tag])
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(found[3]) if m[1]}
            blocks.append(Block(tag, stack[-1][1], names))
            stack.append((tag, len(blocks) - 1))
            links = 0
        else:
            links += tag == "a"
            stack.append((tag, stack[-1][1]))


def clues(block: Block) -> tuple[str, ...]:
    """What a block looks like: its kind, its names, how much text it has and how much of that is links."""
    size = min(int(math.log2(block.chars + 1)), 10) // 2
    return (block.tag, *block.clues, f"size {size}", f"links {round(3 * block.linked / max(block.chars, 1))}")


def learn_layout(pages: list[str]) -> tuple[dict[str, float], tuple[float, float]]:
    """Counts over labelled pages: the log-odds of each clue, and the chance of main text below other and main text."""
    seen, pairs = {"0": Counter(), "1": Counter()}, Counter()
    for page in pages:
        blocks, _ = read_page(page)
        for b in blocks:
            if b.label is not None:
                seen[b.label].update({*clues(b), ""})
                up = blocks[b.parent].label
                if up is not None:
                    pairs[up, b.label] += 1
    main, other = seen["1"].pop(""), seen["0"].pop("")
    odds = {c: math.log((seen["1"][c] + 0.5) / (main + 1)) - math.log((seen["0"][c] + 0.5) / (other + 1))
            for c in {*seen["0"], *seen["1"]}}
    low, high = ((pairs[p, "1"] + 0.5) / (pairs[p, "0"] + pairs[p, "1"] + 1) for p in "01")
    return odds, (low, high)


class PageModel:
    """Finds the main text of pages by what ``learn_layout`` has counted."""

    def __init__(self, odds: dict[str, float], child: tuple[float, float]):
        self.odds, self.child = odds, child
        self.clue_odds = lru_cache(100_000)(lambda c: math.exp(max(-30.0, min(30.0, sum(self.odds.get(x, 0.0) for x in c)))))

    def marginals(self, blocks: list[Block]) -> list[float]:
        """The probability of each block to be main text, given the whole page."""
        low, high = self.child
        n = len(blocks)
        # belief[i]: odds of main from the block and all below it; up[i]: its message to the parent.
        belief = [self.clue_odds(clues(b)) for b in blocks]
        up = [1.0] * n
        for i in range(n - 1, 0, -1):
            b = belief[i] = min(max(belief[i], 1e-100), 1e100)
            parent = blocks[i].parent
            up[i] = (high * b + 1 - high) / (low * b + 1 - low) if parent else 1.0
            belief[parent] *= up[i]
        out = [0.0] * n
        for i in range(1, n):
            parent = blocks[i].parent
            if parent == 0:  # below the root anything can stand
                out[i] = belief[i] / (1 + belief[i])
                continue
            rest = out[parent] / max(1 - out[parent], 1e-100) / up[i]  # the parent's odds without this child
            odds = belief[i] * (low + high * rest) / (1 - low + (1 - high) * rest)
            out[i] = odds / (1 + odds)
        return out

    def main_text(self, page: str | None) -> str:
        """The blocks of main text, one a line; empty for null."""
        blocks, runs = read_page(page or "")
        chance = self.marginals(blocks)
        if len(blocks) == 1:
            return "\n".join(text for _, text in runs)
        return "\n".join(text for block, text in runs if chance[block] >= 0.5 and not blocks[block].hidden)


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``into``; a null page has an empty text.

    Text without any block element is taken whole.  An existing column ``into`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(learn_layout(labelled_pages()))

    def extract(batches):
        own = PageModel(*model.value)
        for batch in batches:
            yield batch.map(own.main_text, na_action=None)

    from collections.abc import Iterator
    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(into, F.pandas_udf(extract, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    return (extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
