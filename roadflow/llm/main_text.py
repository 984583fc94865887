"""The main text of web pages, by a recurrent network that labels every block of a page.

A page is cut into blocks, the texts between tags that start a new line. Each is
described by hashes of the tags, classes and ids around it and of its words. A
bidirectional LSTM reads a page's blocks in order, so every decision rests on the
whole page.

The network is trained on a bounded sample of the pages. Blocks are labelled there by
the elements that name their purpose, and the sample is varied: purposes are renamed
and foreign blocks added, so that the network learns sites that the sample lacks.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadflow.llm.recurrent import BidirectionalLSTM
from roadflow.llm.tables import in_small_batches
from roadflow.llm.texts import slices, words

# Names, in tags, classes and ids, of what surrounds an article, and of what holds one.
AROUND = ("nav menu breadcrumb pagination header masthead footer aside sidebar widget related ad ads advert advertisement banner promo sponsor "
          "cookie consent notice alert popup modal form search login signup subscribe newsletter share social comment comments reply respond").split()
HOLDING = "article main content post entry story body-text".split()
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
             "sub sup time tt u var wbr br math semantics annotation mfenced mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style template noscript iframe object svg canvas annotation head select textarea button".split())
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# Inside a tag, quotes enclose a value only directly after an equals sign.
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|template|textarea|title|noscript|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|$)"
                   rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PATH_BITS, WORD_BITS = 128, 32
SAMPLE_PAGES = 256
PAGES_AT_ONCE = 256


def blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text and surrounding names of every block of a page that shows text, in page order."""
    found, pieces, path, at = [], [], [], 0
    where: tuple[str, ...] = ()

    def finish():
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, where))
        pieces.clear()

    def names():
        return tuple(name for _, own in path for name in own)

    def add(text: str):
        nonlocal where
        if text and not any(tag in UNSEEN for tag, _ in path):
            if not pieces:
                where = names()
            pieces.append(text)

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, rest = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag == "br":
            add(" ")
        if closing:
            if any(tag == open_tag for open_tag, _ in path):
                while path.pop()[0] != tag:
                    pass
            continue
        if tag == "body":
            path = [entry for entry in path if entry[0] == "html"]
        closes = "p" if tag in CLOSES_PARAGRAPH else tag if tag in ("li", "option", "tr", "td", "th", "dt", "dd") else None
        for place in range(len(path) - 1, -1, -1):
            if path[place][0] == closes:
                del path[place:]
            elif path[place][0] in INLINE:
                continue
            break
        if tag not in EMPTY and not rest.endswith("/"):
            given = " ".join("".join(x) for x in NAMES.findall(rest)).lower()
            path.append((tag, (tag, *re.findall("[a-z]+", given))))
    add(page[at:])
    finish()
    return found


def label(path: tuple[str, ...]) -> bool:
    """Whether the names around a block tell that it belongs to an article."""
    holding = [i for i, name in enumerate(path) if name in HOLDING]
    return bool(holding) and not any(name in AROUND for name in path[holding[0]:])


def varied(page: list[tuple[str, tuple[str, ...]]], pick: random.Random) -> list[tuple[str, tuple[str, ...]]]:
    """A page with other names for the same purposes and with blocks of other purposes put in between."""
    renamed = {name: pick.choice(AROUND) for name in AROUND} | {name: pick.choice(HOLDING) for name in HOLDING}
    page = [(text, tuple(renamed.get(name, name) if pick.random() < 0.9 else name for name in path)) for text, path in page]
    for _ in range(pick.randrange(5)):
        place, name = pick.randrange(len(page) + 1), pick.choice(AROUND)
        near = page[min(place, len(page) - 1)][1]
        size = pick.randrange(1, 4)
        page[place:place] = [(pick.choice(page)[0], (*near, pick.choice(("div", "section", "ul", name)), name, pick.choice(("p", "li", "div")))) for _ in range(size)]
    return page


@lru_cache(1 << 14)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_BITS, np.float32)
    for name in path:
        vector[zlib.crc32(name.encode()) % PATH_BITS] = 1
    return vector


def features(page_blocks: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """One row for each block: names around it, shares of its hashed words, and its length."""
    paths = np.array([_path_vector(path) for _, path in page_blocks]).reshape(-1, PATH_BITS)
    counts = []
    for part in slices(pa.array([text for text, _ in page_blocks], pa.string())):
        found = words(part)
        rows = np.repeat(np.arange(part.last - part.first), np.diff(found.bounds))
        places = rows * WORD_BITS + (found.hashes >> np.uint64(32)).astype(np.int64) % WORD_BITS
        counts.append(np.bincount(places, minlength=(part.last - part.first) * WORD_BITS).reshape(-1, WORD_BITS))
    counts = np.concatenate(counts or [np.zeros((0, WORD_BITS))])
    total = counts.sum(1, keepdims=True)
    return np.hstack([paths, counts / np.maximum(total, 1), np.log1p(total) / 5]).astype(np.float32)


def train_labeller(pages: list[str], copies: int = 3, rounds: int = 8) -> BidirectionalLSTM:
    """A network trained on the given pages and on ``copies`` variations of each."""
    pick, cut = random.Random(7), [found for page in pages if (found := blocks(page))]
    cut += [varied(page, pick) for _ in range(copies) for page in list(cut[:len(pages)])]
    network = BidirectionalLSTM(PATH_BITS + WORD_BITS + 1)
    if cut:
        together = [block for page in cut for block in page]
        network.train(features(together), np.array([len(page) for page in cut]),
                      np.array([label(path) for _, path in together], np.float32), rounds)
    return network


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The input columns without the html, and ``text``: the blocks of the page's article, one a line.

    The network is trained on the ``SAMPLE_PAGES`` pages whose ids have the smallest hashes.
    Every page is read whole. A null or empty page, or one without an article, has an
    empty text. Repeated rows and null ids are kept. A column ``text`` in the input is
    replaced, and an empty table gives an empty result.
    """
    whole = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("page"))
    ids = whole.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PAGES)
    # At most SAMPLE_PAGES ids, so this side may be broadcast.
    sample = whole.join(F.broadcast(ids), "id", "left_semi").dropDuplicates(["id"]).orderBy("id")
    network = train_labeller([row["page"] or "" for row in sample.collect()])

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(column), PAGES_AT_ONCE):
            cut = [blocks(page.as_py() or "") for page in column.slice(start, PAGES_AT_ONCE)]
            lengths = np.array([len(page) for page in cut])
            chosen = iter(network.chances(features([block for page in cut for block in page]), lengths) > 0.5)
            texts += ["\n".join([text for text, _ in page if next(chosen)]) for page in cut]
        return pa.array(texts, pa.string())

    others = [c for c in pages.columns if c not in (html_column, "text")]
    return in_small_batches(pages).select(*others, main_text(F.col(html_column)).alias("text"))
