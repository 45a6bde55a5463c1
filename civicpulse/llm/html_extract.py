"""Main text of web pages, with the help of the template that pages of a host share.

Tags and text blocks that occur equally often in every page of a host form an
equivalence class. Classes that most pages hold and that nest in one another are
the host's template; what pages fill in between is their content. The text of
template blocks and of elements that hold no article text is left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import save
from civicpulse.llm.url_filter import url_parts
from civicpulse.session import new_run_dir

# A class belongs to the template if it has two tokens or more and over this share of at least ten pages.
MIN_PAGES = 10
MIN_SHARE = 0.6

# Comments, elements whose content is never markup, and tags; anything else is text. A quote only
# hides a ">" if it opens an attribute's value and is closed again, so every tag ends at some ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
# Elements without article text, and words in class, id or role that mark such elements.
SIDE_ELEMENTS = frozenset("nav header footer aside form button select dialog menu head".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus "
    "footer header masthead menu nav navbar navigation newsletter notice notices popup promo promotion related respond "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Of these, words that also stand in the names of ordinary parts of an article, and the words
# that leave their meaning as it is: "related-links" is a side element, "related-work" is not.
VAGUE_WORDS = frozenset("ad banner notice notices promotion related respond share sharing social subscribe widget".split())
PLAIN_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content div footer header icons inner item items left "
    "links list main media outer page posts right section site stories top wrap wrapper x".split())
# An article of this kind is never the page's own.
COMMENT_WORDS = frozenset("comment comments related respond".split())
# Elements that hold the page or its article, whatever their class says.
PAGE_ELEMENTS = frozenset("html body main article".split())
# Class names such as "no-sidebar" tell what stands beside an element, not what it is.
LAYOUT_WORDS = frozenset("has have no not with without".split())

# A start tag ends these open elements, unless one of the others was opened since.
_CELLS = frozenset("table td th caption button object".split())
_LISTS = _CELLS | frozenset("ul ol menu dl".split())
_ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary table ul".split())
_ENDS = {
    "li": (frozenset(["li"]), _LISTS), "dt": (frozenset(["dt", "dd"]), _LISTS), "dd": (frozenset(["dt", "dd"]), _LISTS),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])), "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["tr"]), frozenset(["table"]))}
_IN_HEAD = frozenset("base basefont bgsound link meta".split())
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


def is_side(name: str, attributes: str, inside_article: bool = False) -> bool:
    """Whether an element holds menus, notices, adverts, comments or the like."""
    if name in SIDE_ELEMENTS:
        return True
    if name in PAGE_ELEMENTS and name != "article":
        return False
    names = [set(re.split(r"[^a-z]+", x)) for value in _NAMES.findall(attributes) for x in value.lower().strip("\"'").split()]
    if name == "article" and not inside_article:
        return any(words and words <= COMMENT_WORDS for words in names)
    return any(words & SIDE_WORDS and not words & LAYOUT_WORDS and (
        words & SIDE_WORDS - VAGUE_WORDS or words <= SIDE_WORDS | PLAIN_WORDS | {""}) for words in names)


class OpenElements:
    """The elements open at a place of a page; ``side`` is the depth of the outermost side element, if any."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.count: Counter[str] = Counter()
        self.side: int | None = None

    def _close(self, wanted: frozenset[str], limits: frozenset[str]) -> None:
        """End the innermost of the ``wanted`` elements and all inside it, unless one of ``limits`` lies between."""
        if not any(self.count[name] for name in wanted):
            return
        for at in range(len(self.names) - 1, -1, -1):
            if self.names[at] in wanted:
                self.count.subtract(self.names[at:])
                del self.names[at:]
                if self.side is not None and self.side >= at:
                    self.side = None
                return
            if self.names[at] in limits:
                return

    def start(self, name: str, attributes: str) -> None:
        if self.names and self.names[-1] == "head" and name not in _IN_HEAD:
            self._close(frozenset(["head"]), frozenset())
        if name in _ENDS_P:
            self._close(frozenset(["p"]), _CELLS)
        if name in _ENDS:
            self._close(*_ENDS[name])
        if name in VOID:
            return
        if self.side is None and is_side(name, attributes, self.count["article"] > 0):
            self.side = len(self.names)
        self.names.append(name)
        self.count[name] += 1

    def end(self, name: str) -> None:
        if name not in ("html", "body"):
            self._close(frozenset([name]), frozenset(["table"]) if name in _TABLE_PARTS else _CELLS)


def page_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """``(tokens, blocks)``: tags and text blocks in page order, and the blocks that can be article text.

    Only blocks inside ``article`` or else ``main`` elements count, if these hold over a third of the page's text.
    """
    tokens: list[str] = []
    blocks: dict[str, list[str]] = {"": [], "main": [], "article": []}
    opened, pending, at = OpenElements(), [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split()) if pending else ""
        pending.clear()
        if text:
            tokens.append(text)
            if opened.side is None:
                blocks[""].append(text)
                for name in ("main", "article"):
                    if opened.count[name]:
                        blocks[name].append(text)

    page = f"{page or ''}>"  # ends a tag that the page leaves open
    for found in MARKUP.finditer(page):
        if found.start() > at:
            pending.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in INLINE and not (found[4] and is_side(name, found[4])) and (
                opened.side is None or name != opened.names[opened.side]):
            continue
        flush()
        tokens.append(f"<{found[2]}{name}>")
        if found[2]:
            opened.end(name)
        else:
            opened.start(name, found[4])
    pending.append(page[at:-1])
    flush()
    size = {name: sum(map(len, texts)) for name, texts in blocks.items()}
    chosen = next((name for name in ("article", "main") if 3 * size[name] > size[""]), "")
    return tokens, blocks[chosen]


def _token_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        known = set()
        for host, page in zip(batch["host"], batch["html"]):
            tokens = page_blocks(page)[0]
            key = int.from_bytes(hashlib.blake2b("\0".join(tokens).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            if (host, key) in known:
                continue
            known.add((host, key))
            # The empty token stands once in every page, so its count is the host's size.
            places: dict[str, list[int]] = {"": [-1]}
            for at, token in enumerate(tokens):
                places.setdefault(token, []).append(at)
            out += [(host, key, t, len(p), p[0], p[-1]) for t, p in places.items()]
        frame = pd.DataFrame(out, columns=["host", "page_key", "token", "times", "first", "last"])
        frame["is_page"] = frame["token"] == ""
        frame["is_text"] = ~frame["token"].str.startswith("<")
        frame["token"] = pd.util.hash_array(frame["token"].to_numpy(object)).view(np.int64)
        yield frame


def nested_classes(tokens: pd.DataFrame) -> pd.DataFrame:
    """Tokens of valid classes that lie apart or inside one another, largest support first."""
    kept: list[tuple[float, float]] = []
    parts = []
    for _, group in sorted(tokens.groupby(["n_pages", "vector"]), key=lambda x: (-x[0][0], x[0][1])):
        low, high = group["first"].min(), group["last"].max()
        crosses = any(a < low <= b < high or low < a <= high < b for a, b in kept)
        if len(group) > 1 and not crosses:
            kept.append((low, high))
            parts.append(group)
    return pd.concat(parts) if parts else tokens.iloc[:0]


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, blocks)``: hashes of the text blocks in the template of each host of ``pages (host, html)``.

    Pages with the same tags and text count once, so copies of an article do not
    make it a template. An occurrence vector is held as the sum of a hash of page and count, so equal
    vectors have equal sums and a host of any size is never gathered. What is
    gathered for a host are its template's tokens, no more than a page has.
    """
    counted = pages.select("host", "html").mapInPandas(
        _token_rows, "host string, page_key long, token long, times int, first long, last long, is_page boolean, is_text boolean") \
        .distinct().groupBy("host", "token", "is_page").agg(
            F.count("*").alias("n_pages"), F.sum(F.xxhash64("page_key", "times").cast("decimal(38,0)")).cast("string").alias("vector"),
            F.avg("first").alias("first"), F.avg("last").alias("last"), F.max("is_text").alias("is_text"))
    frequent = save(counted.where(F.col("n_pages") >= MIN_PAGES * MIN_SHARE))
    sizes = frequent.where("is_page").select("host", F.col("n_pages").alias("size")).where(F.col("size") >= MIN_PAGES)
    common = frequent.where("not is_page").join(sizes, "host").where(F.col("n_pages") > MIN_SHARE * F.col("size"))

    def template(tokens: pd.DataFrame) -> pd.DataFrame:
        texts = nested_classes(tokens).query("is_text")["token"].tolist()
        return pd.DataFrame({"host": tokens["host"].iloc[:1], "blocks": [texts]})

    return common.groupBy("host").applyInPandas(lambda t: template(t), "host string, blocks array<long>").where("size(blocks) > 0")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages (page_id, url, html)``.

    Character references are decoded, white space in a block becomes one space
    and blocks are joined by one. Null or blank pages have an empty text. Pages
    without a host in their URL share one template; repeated rows stay, and
    other columns are ignored.
    """
    rows = pages.select("page_id", "url", url_parts(pages["url"])[0].alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, templates in batches:
            out = []
            for page, template in zip(texts, templates):
                blocks = page_blocks(page)[1]
                if template is not None and len(template) and blocks:
                    known = np.isin(pd.util.hash_array(np.array(blocks, object)).view(np.int64), template)
                    blocks = [b for b, k in zip(blocks, known) if not k]
                out.append(" ".join(blocks))
            yield pd.Series(out, dtype=object)

    text = F.pandas_udf(extract, "string")
    # Written out, the templates have a known size: while they are small, pages stay where they are.
    path = new_run_dir(pages.sparkSession, "host-templates")
    host_templates(rows).write.parquet(path)
    templates = pages.sparkSession.read.schema("host string, blocks array<long>").parquet(path)
    return rows.join(templates, "host", "left").select("page_id", "url", text("html", "blocks").alias("text"))
