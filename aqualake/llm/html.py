"""Main text of web pages by two-pass block rules."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.texts import text_function

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg math canvas iframe object select option textarea "
                   "button datalist".split())

# Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())

# Elements that never have content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that may stand in the head. Its end tag is often left out; any other element or text ends it.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())

# Elements within lines. Their end tags close no block element that was begun inside them.
INLINE = frozenset("a b big code em font i nobr s small span strike strong sub sup tt u".split())

# Elements around menus, footers and sidebars.
SURROUNDINGS = frozenset("nav footer aside menu dialog".split())

# Whole class and id names of the readers' comments, which also stand inside an article or main element.
COMMENT_SECTIONS = frozenset("comment comments comment-list commentlist comments-area disqus_thread respond".split())

# Words in class and id names of page furniture and of the article.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent copyright disclaimer disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# Function words of English, French, German and Spanish: running text is dense in them, menus and adverts are not.
STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their "
    "they this to was we were which with you "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur ne par pas pour qui que se sur un une "
    "als auch auf aus bei das dem den der die ein eine einer er es für ich im ist mit nicht sich sie sind und von "
    "war wie zu zum zur "
    "al como con del el ella ellos era esta este lo los las más no o para pero por su sus una y".split())

SHORT = 70
LONG = 200
MANY_STOP_WORDS = 0.32
SOME_STOP_WORDS = 0.20
MANY_LINKS = 0.5
SOME_LINKS = 0.2

# An element with a larger share of the page's unlinked text is its layout, whatever its names say.
LAYOUT_SHARE = 0.75

_names = re.compile(r"[a-z]+").findall
_words = re.compile(r"\w+").findall


@dataclass
class Mark:
    """An element that looks like page furniture, the marked one around it, and what may speak for it."""

    around: int
    comments: bool = False
    holds_article: bool = False


class Open(NamedTuple):
    """An open element, what holds for the text in it, and the number of block elements open there."""

    tag: str = ""
    out: bool = False
    article: int = 0
    mark: int = 0
    blocks: int = 0


@dataclass
class Block:
    """A run of text between block elements, and where it stands."""

    article: int
    heading: bool
    code: bool
    mark: int
    pieces: list[str] = field(default_factory=list)
    link_pieces: list[str] = field(default_factory=list)

    def finish(self) -> None:
        self.text = " ".join("".join(self.pieces).split())
        self.linked = len(" ".join("".join(self.link_pieces).split()))


class BlockReader(HTMLParser):
    """Splits a page into blocks of text; leaves out hidden elements and menus, and marks what may be furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Number 0 stands for no mark.
        self.marks = [Mark(0)]
        # Open elements, whether they are left out, their nearest article or main element, their nearest mark.
        self.open: list[Open] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        # Place of the link that text belongs to. Links don't nest, and an anchor without a target is none.
        self.link: int | None = None
        self.articles = 0
        self.block: Block | None = None

    def end_block(self) -> None:
        if self.block:
            self.block.finish()
            if self.block.text:
                self.blocks.append(self.block)
        self.block = None

    @property
    def around(self) -> Open:
        return self.open[-1] if self.open else Open()

    def leave(self, tag: str) -> None:
        """Closes the nearest open element of this name and all in it. One that isn't open has no effect."""
        if not self.places[tag] or tag in INLINE and self.around.blocks > self.open[self.places[tag][-1]].blocks:
            return
        for _ in range(len(self.open) - self.places[tag][-1]):
            self.places[self.open.pop().tag].pop()
        if self.link is not None and self.link >= len(self.open):
            self.link = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.around.tag == "head" and tag not in HEAD_CONTENT or tag == "body":
            self.leave("head")
        if tag in BLOCKS:
            self.end_block()
            if tag == "p" and self.around.tag == "p":
                self.leave("p")
        elif tag == "br" and self.block:
            self.block.pieces.append(" ")
        elif tag == "a":
            self.link = len(self.open) if any(name == "href" for name, _ in attrs) else None
        if tag in VOID:
            return
        _, out, article, mark, depth = self.around
        if not out:
            out = tag in HIDDEN or tag in SURROUNDINGS or tag == "header" and not article or any(
                name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        if not out and tag in ("article", "main"):
            if not self.marks[mark].comments:
                self.articles += 1
                article = self.articles
            self.keep_around(mark)
        elif not out and tag not in ("html", "body"):
            names = " ".join(value.lower() for name, value in attrs if name in ("class", "id", "role") and value)
            comments = self.marks[mark].comments or not COMMENT_SECTIONS.isdisjoint(names.split())
            words = set(_names(names))
            if comments > self.marks[mark].comments or tag == "form" or (
                    not article and words & FURNITURE_WORDS and not words & ARTICLE_WORDS):
                self.marks.append(Mark(mark, comments))
                mark = len(self.marks) - 1
        self.places[tag].append(len(self.open))
        self.open.append(Open(tag, out, article, mark, depth + (tag in BLOCKS)))

    def keep_around(self, mark: int) -> None:
        """Notes that the marked elements around an article hold it; one among readers' comments is a comment."""
        while mark and not self.marks[mark].comments and not self.marks[mark].holds_article:
            self.marks[mark].holds_article = True
            mark = self.marks[mark].around

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "a":
            self.link = None
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.around.tag == "head" and not data.isspace():
            self.leave("head")
        _, out, article, mark, _ = self.around
        if out:
            return
        if not self.block:
            heading = any(re.fullmatch("h[1-6]", name) for name, *_ in self.open[-4:])
            code = any(name == "pre" for name, *_ in self.open[-4:])
            self.block = Block(article, heading, code, mark)
        self.block.pieces.append(data)
        if self.link is not None:
            self.block.link_pieces.append(data)


def without_furniture(blocks: list[Block], marks: list[Mark]) -> list[Block]:
    """Blocks that no mark speaks against.

    A mark counts unless its element holds an article or most of the page's
    text; that of readers' comments always counts.
    """
    sizes = [0] * len(marks)
    for block in blocks:
        sizes[block.mark] += len(block.text) - block.linked
    for at in range(len(marks) - 1, 0, -1):
        sizes[marks[at].around] += sizes[at]
    against = [False]
    for mark, own in zip(marks[1:], sizes[1:]):
        layout = mark.holds_article or own > LAYOUT_SHARE * sizes[0]
        against.append(against[mark.around] or mark.comments or not layout)
    return [block for block in blocks if not against[block.mark]]


def count_words(block: Block) -> tuple[int, int]:
    """Stop words and all words of a block."""
    words = _words(block.text.lower())
    return sum(word in STOP_WORDS for word in words), len(words)


def classify(blocks: list[Block]) -> list[str]:
    """First pass: good, bad, or short when the block alone doesn't tell.

    Stop words decide only on a page that is dense in them as a whole. Another
    page is in a language without a list here, so length and links decide.
    """
    links = [block.linked / len(block.text) for block in blocks]
    long = {at: count_words(block) for at, block in enumerate(blocks)
            if len(block.text) >= SHORT and links[at] <= MANY_LINKS and not block.heading and not block.code}
    stops, words = (sum(counts) for counts in zip((0, 0), *long.values()))
    listed = stops >= SOME_STOP_WORDS * words

    def label(at: int, block: Block) -> str:
        if links[at] > MANY_LINKS:
            return "bad"
        if "\N{COPYRIGHT SIGN}" in block.text and len(block.text) < LONG and not block.article:
            return "bad"
        if at not in long:
            return "short"
        few_links = links[at] <= SOME_LINKS
        if not listed:
            return "good" if few_links else "short"
        density = long[at][0] / max(long[at][1], 1)
        if density >= MANY_STOP_WORDS or density >= SOME_STOP_WORDS and few_links:
            return "good"
        # Parts of an article may lack stop words, such as lists of names or works; the rest of it decides.
        return "short" if block.article or density >= SOME_STOP_WORDS / 2 and few_links else "bad"

    return [label(at, block) for at, block in enumerate(blocks)]


def main_text(html: str) -> str:
    """The page's article, one line per block.

    In a second pass every undecided block takes the label of the nearest
    decided one; a heading looks ahead, and at equal distance good wins. An
    undecided block also counts as text when its article or main element has a
    good block, or when it is in such an element and the page has no good block.
    With no decided block at all, undecided blocks count as text.
    """
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = without_furniture(reader.blocks, reader.marks)
    labels = classify(blocks)
    decided = [at for at, label in enumerate(labels) if label != "short"]
    texts = {block.article for block, label in zip(blocks, labels) if label == "good"}
    before = [None] * len(labels)
    after = [None] * len(labels)
    last = None
    for at, label in enumerate(labels):
        last = at if label != "short" else last
        before[at] = last
    last = None
    for at in range(len(labels) - 1, -1, -1):
        last = at if labels[at] != "short" else last
        after[at] = last

    def good(at: int) -> bool:
        if labels[at] != "short":
            return labels[at] == "good"
        if not decided or blocks[at].article and (not texts or blocks[at].article in texts):
            return True
        near = [n for n in (before[at], after[at]) if n is not None]
        if blocks[at].heading and after[at] is not None:
            near = [after[at]]
        closest = min(abs(n - at) for n in near)
        return any(labels[n] == "good" for n in near if abs(n - at) == closest)

    return "\n".join(block.text for at, block in enumerate(blocks) if good(at))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and the main ``text`` of the whole HTML.

    Character references are decoded and white space inside a block becomes one
    space. Null, empty and text-free pages give an empty text. The time a page
    takes grows with its length, however its tags are nested or left open.
    """
    text = text_function("string", lambda: lambda pages: pa.array(map(main_text, pages), pa.string()))
    return pages.select(F.col(id_col), F.col(url_col), text(F.col(html_col)).alias("text"))
