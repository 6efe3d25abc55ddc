"""Main text of web pages by block rules in two passes.

The page is cut into blocks at its block elements. The first pass decides clear cases: a block
full of links or inside a menu, footer, form, advert or the like is boilerplate; a long block
with many stop words, or inside the article element, is text. Short blocks stay open. In
the second pass each takes the label of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from has have he in is it not of on or that the this to was were what with you "
    "auf aus bei das dem den der des die ein eine einer für im ist mit nicht sich sie und von wie zu "
    "au aux avec ce dans de du elle en est et il la le les ne pas par pour qui que se sur un une "
    "al como con del el es esta las lo los más no para por se son su sus una y".split()
)
SHORT_CHARS = 70
STOP_SHARE = 0.2
LINK_SHARE = 0.4

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NEVER = frozenset("aside button dialog fieldset footer form head menu nav select title".split())
_ARTICLE = frozenset(("article", "main"))
_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe"""
    r"""|sidebar|widget|menu|nav\w*|breadcrumbs?|comments?|comment-?list|disqus|replies|related|share|social|footer|complementary|contentinfo)(?![a-z])""",
    re.IGNORECASE,
)
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|object)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)


@dataclass
class Block:
    text: str
    link_chars: int
    outside: bool
    article: bool


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; white space in each is one space."""
    out: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []
    outside = article = False
    links, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, links, outside, article))
        parts.clear()
        links = 0

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at : tag.start()])
            links += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS or (name == "span" and _NAMES.search(tag[4])):
            close()
        if name in _VOID or (name not in _BLOCKS and name != "span"):
            continue
        if tag[2]:
            if any(name == s[0] for s in stack):
                if any(name == s[0] and s[1] != outside for s in stack[-1:]):
                    close()
                while (last := stack.pop())[0] != name:
                    pass
                if last[1] != outside:
                    close()
                outside, article = last[1], last[2]
        elif name != "p" and not name.startswith("h") or name in ("html", "head", "header"):
            stack.append((name, outside, article))
            hidden = name in _NEVER or (name == "header" and not article) or (name not in ("html", "body") and bool(_NAMES.search(tag[4])))
            outside, article = outside or hidden, article or name in _ARTICLE
    parts.append(html[at:])
    close()
    return out


def main_text(html: str | None) -> str:
    """The blocks that both passes keep, joined by one space; empty for null or empty pages."""
    found = blocks(html or "")
    within = any(b.article and not b.outside for b in found)
    found = [b for b in found if not b.outside and (b.article or not within)]
    labels: list[bool | None] = []
    for block in found:
        words = block.text.lower().split()
        if block.link_chars > LINK_SHARE * len(block.text):
            labels.append(False)
        elif len(block.text) < SHORT_CHARS:
            labels.append(None)
        else:
            labels.append(block.article or sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words))
    decided = [k for k, label in enumerate(labels) if label is not None and not (found[k].article and not label)]
    kept = []
    for k, block in enumerate(found):
        label = labels[k]
        if label is None:  # equally near neighbours: text wins
            near = min((abs(d - k) for d in decided), default=0)
            label = not decided or any(labels[d] for d in decided if abs(d - k) == near)
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, from its whole ``html``.

    Null and empty pages have an empty text. Rows are kept one by one, repeated ones too;
    other columns are ignored.
    """
    def extracted(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
