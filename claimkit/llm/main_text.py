"""The main text of web pages by rules on blocks, in two passes.

First each block is judged alone: by its place in the page's structure, by the
share of its text in links, by its length and by its share of stop words, as far as
those of the page's language are known. Short blocks stay open. Then an open block takes
the label of its nearest decided neighbours, where the borders of an article or of a menu
count as decided. Lists of links and a site's notices go within an article too, with
their heading.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.batches import text_slices

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|[^<]+|<",
    re.S,
)
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    *"address article aside blockquote body caption center dd details dialog div dl dt fieldset".split(),
    *"figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p".split(),
    *"pre section summary table tbody td tfoot th thead tr ul".split(),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "head", "button", "dialog"}
ARTICLE = {"article", "main"}
MARKED = BLOCKS - HEADINGS - ARTICLE - {"html", "body"}
# What stands beside the article, as a whole word of a class, id or role. Words such as
# "with-sidebar" or "related-work" say something else.
BESIDE = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|post|article|entry)[_-]+)*"
    r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|sidebar|side-?nav|nav[a-z]*|menu|breadcrumbs?"
    r"|footer|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri[a-z]+|signup|login"
    r"|share|sharing|social|related|recommend[a-z]*|comments?|replies|disqus|widget|search|complementary"
    r"|contentinfo|copyright|(?:site|global|main|top)[_-]+header)"
    r"(?:[_-]+(?:area|bar|block|box|banner|buttons?|container|icons?|inner|items?|links?|list|menu|section"
    r"|wrap|wrapper|articles|posts|stories|news|form|notice|[0-9]+))*",
    re.I,
)
ATTRIBUTES = re.compile(r"([^\s=>\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

# Frequent words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was were will with not have "
    "der die das den dem des ein eine einer und ist im mit auf für von zu sich nicht auch als "
    "le la les un une des du de et est en que qui dans pour par sur pas avec au ce il elle "
    "el los las una y es por con para del se no lo su al como más o os as um uma e é do da em não".split()
)

LONG, MEDIUM = 200, 70
MAX_LINKS = 0.5
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.3, 0.1
USUAL_STOP_WORDS = 0.2
"""Share of stop words that prose in a known language has at least."""
# Chinese, Japanese and Korean letters, and how many others say as much as one of them.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE_LETTERS = 3
# What a site tells its visitors, which is never part of an article. Terms and licences may
# be, as they can belong to the text.
SITE_NOTICES = ("use cookies", "uses cookies", "enable javascript")
SENTENCE_END = re.compile(r"[.!?:;…。！？؟।][\"'”’»)\]]*$")
GOOD, OPEN, BAD = "good", "open", "bad"


class Block(NamedTuple):
    text: str
    linked: int
    """Characters in links."""
    links: int
    """Links that begin in the block."""
    region: str
    """``article``, ``beside`` or an empty string."""
    heading: bool


def is_beside(attributes: str, in_article: bool) -> bool:
    """Whether a block with these attributes is hidden or stands beside the article.
    A header in an article holds its title."""
    for name, value in ATTRIBUTES.findall(attributes):
        name = name.lower()
        if name == "hidden":
            return True
        if name in ("class", "id", "role"):
            for word in value.strip("\"'").split():
                if BESIDE.fullmatch(word) or (not in_article and word.lower() == "header"):
                    return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text, in page order."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked: list[str] = []
    links = begun = 0
    region = ""
    heading = False

    def end_block() -> None:
        nonlocal begun
        if text:
            clean = " ".join(html.unescape("".join(text)).split())
            if clean:
                inside = len(" ".join(html.unescape("".join(linked)).split()))
                out.append(Block(clean, inside, begun, region, heading))
            text.clear()
            linked.clear()
        begun = 0

    at = 0
    while at < len(page):
        token = TOKENS.match(page, at)
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            piece = token[0]
            if piece[0] != "<" or len(piece) == 1:
                text.append(piece)
                if links:
                    linked.append(piece)
            continue
        if token[1]:
            if name in BLOCKS:
                end_block()
                heading = False
            if opened[name]:
                while True:
                    closed, region = stack.pop()
                    opened[closed] -= 1
                    links -= closed == "a"
                    if closed == name:
                        break
            continue
        if name in UNREAD:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in BLOCKS:
            end_block()
            heading = name in HEADINGS
        if name == "br":
            text.append(" ")
        if name in VOID:
            continue
        stack.append((name, region))
        opened[name] += 1
        links += name == "a"
        begun += name == "a"
        if name in ARTICLE:
            # In a comment or a list of teasers, or the page's own article in a marked frame.
            region = "framed" if region in ("beside", "framed") else "article"
        elif region != "beside":
            in_article = region in ("article", "framed")
            if (name in BOILERPLATE and not (name == "header" and in_article)) or (
                name in MARKED and token[3] and is_beside(token[3], in_article)
            ):
                region = "beside"
    end_block()
    framed = "beside" if any(block.region == "article" for block in out) else "article"
    return [block._replace(region=framed) if block.region == "framed" else block for block in out]


def size_of(text: str) -> int:
    """Characters, where those that stand for syllables or words count as several."""
    return len(text) if text.isascii() else len(text) + (WIDE_LETTERS - 1) * len(WIDE.findall(text))


def stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words) / len(words)


def is_notice(text: str) -> bool:
    """Whether most of the text is a site's notice to its visitors."""
    text = text.lower()
    if not any(notice in text for notice in SITE_NOTICES):
        return False
    sentences = re.split("[.!?]", text)
    return 2 * sum(len(s) for s in sentences if any(notice in s for notice in SITE_NOTICES)) > len(text)


def listed_links(blocks: list[Block]) -> list[bool]:
    """For each block whether it is mostly links and there are several, in itself or in the
    blocks beside it. A single link may be a sentence of the article."""
    mostly = [not b.heading and b.linked > MAX_LINKS * len(b.text) for b in blocks]
    beside = zip([False, *mostly], [*mostly[1:], False])
    return [m and (b.links > 1 or before or after) for m, b, (before, after) in zip(mostly, blocks, beside)]


def judge(block: Block, size: int, density: float, listed: bool, known: float) -> str:
    """First pass: a block's label by what it is, or OPEN if that can't tell.

    ``known`` is how far the page's language is one whose stop words are known, from 0
    to 1. As far as it is not, length and links decide."""
    in_article = block.region == "article"
    if block.region == "beside" or (listed if in_article else block.linked > MAX_LINKS * len(block.text)):
        return BAD
    if in_article and not block.heading and is_notice(block.text):
        return BAD
    if size < MEDIUM:
        return OPEN
    if density >= MANY_STOP_WORDS * known or (density >= SOME_STOP_WORDS * known and size >= LONG):
        return GOOD
    return OPEN if in_article or density >= SOME_STOP_WORDS * known else BAD


def main_text(page: str) -> str:
    """The page's article, one block per line; empty if it has none."""
    blocks = blocks_of(page)
    measures = [(size_of(b.text), stop_word_share(b.text)) for b in blocks]
    prose = [
        (size, density)
        for b, (size, density) in zip(blocks, measures)
        if size >= MEDIUM and b.linked <= MAX_LINKS * len(b.text) and b.region != "beside"
    ]
    usual = sum(size * density for size, density in prose) / max(1, sum(size for size, _ in prose))
    known = min(1.0, usual / USUAL_STOP_WORDS)
    judged = [
        (judge(b, *measure, listed, known), b.region)
        for b, measure, listed in zip(blocks, measures, listed_links(blocks))
    ]
    before = nearest(judged)
    after = nearest(judged[::-1])[::-1]
    kept: list[str] = []
    # Going backwards, what follows a heading up to the next one is known when it comes.
    dropped = left = False
    for block, (label, region), a, b in reversed(list(zip(blocks, judged, before, after))):
        if label != OPEN:
            good = label == GOOD
        elif region == "article":
            # Between two lists of links a sentence is still the article's.
            good = GOOD in (a, b) or block.heading or bool(SENTENCE_END.search(block.text))
        else:
            good = b == GOOD and (block.heading or a == GOOD)
        if block.heading:
            good = good and not (region == "article" and dropped and not left)
            dropped = left = False
        elif region == "article":
            dropped, left = dropped or not good, left or good
        if good:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def nearest(judged: list[tuple[str, str]]) -> list[str]:
    """For each block the last decided label up to it. The border of a region
    decides for the blocks behind it: good in an article, else bad."""
    labels = []
    last, place = BAD, ""
    for label, region in judged:
        if region != place:
            last, place = GOOD if region == "article" else BAD, region
        last = last if label == OPEN else label
        labels.append(last)
    return labels


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html"
) -> DataFrame:
    """Extract the main text of every whole page.

    Returns the columns ``keep``, ``text`` and ``n_chars`` (code points), one row
    per row of ``pages``. White space within a block becomes one blank, blocks are
    joined by a line feed. A null, empty or text-free page gives an empty text.
    Broken markup is read as far as it goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page) if page else "" for page in batch.column("html").to_pylist()]
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=names)

    names = [f"c{i}" for i in range(len(keep))] + ["text"]
    rows = pages.select(
        *(F.col(c).alias(f"c{i}") for i, c in enumerate(keep)), F.col(html_column).cast("string").alias("html")
    )
    kinds = [f"c{i} {rows.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(keep))]
    texts = rows.mapInArrow(run, ", ".join([*kinds, "text string"]))
    return texts.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(keep)), "text", F.length("text").cast("long").alias("n_chars")
    )
