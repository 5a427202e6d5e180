"""Main text of web pages: blocks are classified by rules, undecided ones by their neighbours."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm.frames import table, with_python

#: Elements whose content is never text of the page.
SKIPPED = set("script style noscript template head title svg math iframe object select option textarea button".split())
#: Elements of the head; any other one ends it, whether or not the page says so.
HEAD = set("title meta link base style script noscript template".split())
#: Elements that hold page furniture.
FURNITURE = set("nav footer aside form menu dialog fieldset".split())
#: Names in class, id or role that mark page furniture.
FURNITURE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent dialog disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promoted promotion related replies respondents share "
    "sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words beside such a name that say the element only belongs to a page with furniture, or that it heads an article.
NOT_ITSELF, ARTICLE_PARTS = {"has", "no", "with", "without"}, {"article", "entry", "post", "story", "content"}
#: Elements that hold the article.
ARTICLE = {"article", "main"}
#: Elements that end a block where they begin or end.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Characters below which a block is short, and from which it is long; a character of a language written
#: without spaces counts as DENSE.
SHORT, LONG, DENSE = 70, 200, 3
#: Most of a block that links may hold; inside an article only blocks that are links all over go.
LINKS_MOST, LINKS_MOST_INSIDE = 0.2, 0.9
STOPS_FEW, STOPS_MANY = 0.15, 0.30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    """a about after all also an and any are as at be because been but by can could do for from had has have he her his
    how i if in into is it its just more my no not of on one or our out she so some than that the their them then there
    these they this to up was we were what when which who will with would you your
    aber als am an auch auf aus bei bin bis da das dass dem den der des die durch ein eine einem einen einer eines er es
    für hat hatte ich ihr im ist ja kann mit nach nicht noch nur oder sein sich sie sind so über um und uns unter vom von
    vor war was wenn werden wie wir wird zu zum zur
    au aux avec ce ces cette comme dans de des du elle en est et été il ils je la le les leur lui mais ne nous on ou où
    par pas plus pour qu que qui sa se ses son sont sur un une vous y
    al como con cuando del donde el ella entre era es esta este está fue ha hay la las lo los me muy más no nos o para
    pero por que se si sin sobre son su sus también un una y ya""".split()
)


#: Frequent function characters of Chinese and Japanese.
STOP_CHARACTERS = set("的了是在和不有我他这這为為与與也就都而及之のにはをたがでてとしれもな")
#: Characters of languages written without spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


def names_furniture(value: str) -> bool:
    """Whether a class, id or role names page furniture, also as a part such as in ``site-footer``."""
    for name in value.lower().split():
        words = set(re.split("[-_]+", name))
        found = words & FURNITURE_NAMES
        if words & ARTICLE_PARTS:
            found -= {"header", "banner", "masthead"}
        if found and not words & NOT_ITSELF:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects blocks as (text, characters inside links, marks); a mark is good or bad, with its element's number.

    The linked characters of a heading inside an article don't count.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, list[tuple[str, int]]]] = []
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, [(mark, n) for _, mark, n in self.open if mark in ("good", "bad")]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.open = [element for element in self.open if element[0] != "head"]
        if tag in BLOCKS:
            self.end_block()
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                self.close_implied(tag)
        elif tag == "br":
            self.parts.append("\n")
        if tag in VOID:
            return
        mark = ""
        if tag in SKIPPED:
            mark = "skip"
        elif tag in FURNITURE or (tag == "header" and not any(t in ARTICLE for t, *_ in self.open)):
            mark = "bad"
        elif tag not in ("html", "body") and any(
            key in ("class", "id", "role") and value and names_furniture(value) for key, value in attrs
        ):
            mark = "bad"
        elif tag in ARTICLE:
            mark = "good"
        self.elements += 1
        self.open.append((tag, mark, self.elements))

    def close_implied(self, tag: str) -> None:
        """An element such as p ends where the next of its kind begins, unless another block lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i]
                return
            if self.open[i][0] in BLOCKS:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS or tag in SKIPPED:
                    del self.open[i:]
                else:
                    del self.open[i]
                return
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if any(mark == "skip" for _, mark, _ in self.open):
            return
        self.parts.append(data)
        tags = {tag for tag, *_ in self.open}
        if "a" in tags and not (tags & HEADINGS and tags & ARTICLE):
            self.linked += len(data.strip())


def _hints(blocks: list[tuple[str, int, list[tuple[str, int]]]]) -> list[str]:
    """What the markup says of each block: good inside an article, bad inside page furniture, or nothing.

    Furniture around the only article, or around most of a page without one, is a wrapper and says nothing.
    """
    held = Counter()
    for text, _, marks in blocks:
        held.update({n: len(text) for mark, n in marks if mark == "bad"})
    most = sum(len(text) for text, *_ in blocks) / 2
    whole = [[mark for mark, _ in marks] for *_, marks in blocks]
    inside = [[mark for mark, n in marks if held[n] <= most] for *_, marks in blocks]
    nearest = [marks[-1:] for marks in inside]
    for choice in (whole, inside, nearest, inside):
        hints = ["bad" if "bad" in marks else "good" if marks else "" for marks in choice]
        if "good" in hints:
            break
    return hints


def blocks_of(html: str) -> list[tuple[str, int, str]]:
    """The text blocks of a page in order as (text, characters inside links, hint), white space made single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [(text, linked, hint) for (text, linked, _), hint in zip(parser.blocks, _hints(parser.blocks))]


def first_pass(text: str, linked: int, hint: str) -> str:
    """Label a block good, bad, near (probably good) or short (undecided).

    Inside an article the rules judge one step milder, and sentences may hold links.
    """
    if hint == "bad" or linked / len(text) > (LINKS_MOST_INSIDE if hint == "good" else LINKS_MOST):
        return "bad"
    label = _by_words(text, linked)
    return {"near": "good", "good": "good"}.get(label, "near") if hint == "good" else label


def _by_words(text: str, linked: int) -> str:
    words, size = text.lower().split(), len(text)
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if 2 * len(UNSPACED.findall(text)) > size:
        stops, size = DENSE * sum(c in STOP_CHARACTERS for c in text) / size, DENSE * size
    if size < SHORT:
        return "bad" if linked else "short"
    if stops >= STOPS_MANY:
        return "good" if size > LONG else "near"
    return "near" if stops >= STOPS_FEW else "bad"


def second_pass(labels: list[str]) -> list[bool]:
    """Which blocks are main text: undecided ones follow the nearest decided neighbours.

    A short block needs a good block on both sides, a near one on either side, or to stand alone with
    no decided block at all; the edge of a page counts as bad.
    """
    n = len(labels)
    before, after = ["bad"] * n, ["bad"] * n
    last = "bad"
    for i in range(n):
        before[i] = last
        last = labels[i] if labels[i] in ("good", "bad") else last
    last = "bad"
    for i in range(n - 1, -1, -1):
        after[i] = last
        last = labels[i] if labels[i] in ("good", "bad") else last
    alone = not {"good", "bad"} & set(labels)
    return [
        label == "good"
        or label == "near" and (alone or "good" in (before[i], after[i]))
        or label == "short" and before[i] == after[i] == "good"
        for i, label in enumerate(labels)
    ]


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    blocks = blocks_of(html or "")
    labels = [first_pass(*block) for block in blocks]
    if "good" not in labels:
        # an article of short blocks, or in a language without stop words here
        labels = ["good" if label == "near" and hint == "good" else label for label, (*_, hint) in zip(labels, blocks)]
    kept = second_pass(labels)
    return "\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for every page.

    A null page counts as empty and has an empty text; repeated rows keep a row each; other columns
    are not read.  Pages are parsed whole.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    text = with_python(pages).select("page_id", "url", extract("html").alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def stored_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return page_texts(table(spark, base_dir, "pages"))
