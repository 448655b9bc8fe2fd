"""Main text of web pages by consensus among the pages of a host.

Every page scores its containers by the text they hold outside links and votes
for the best one, named by its path of tags and classes with numbers removed.
The votes are counted per host in Spark. Each page then takes its own best
container, or the most voted one among those that score nearly as well on it, so
a host may have several templates, and widens it to take in a headline or lead
beside it. Pages are parsed once, into text blocks that
each name their container, so the second extraction is a filter over stored blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

LEAST_SHARE = 0.05  # of a host's votes, so that a host keeps at most 20 paths
NEAR_TIE = 2 / 3  # of the best score on a page, from which votes decide
# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|svg|iframe|select|title|object"
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[!?/a-z][^>]*+>|(?P<text>[^<]++|<)""",
    re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr td th".split())
SPACING = {"br", "td", "th"}
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li pre tr".split())
# An opening tag ends these open elements, up to the nearest element of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ASIDE_TAGS = set("head nav header footer aside form button dialog menu".split())
ASIDE_NAMES = set("nav navbar navigation menu header masthead footer sidebar aside ad ads advert advertisement adverts banner promo "
                  "sponsor sponsored cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search "
                  "share sharing social related recommended comment comments reply replies disqus breadcrumb breadcrumbs pagination "
                  "pager widget toolbar copyright complementary contentinfo".split())
COMMENTS = set("comment comments reply replies disqus".split())
# Words that may stand beside the above in a name: "left-sidebar", but not "has-sidebar".
PLACES = set("site page main primary secondary top bottom left right global mobile area bar box block container inner wrap wrapper "
             "section list item items links buttons icons posts widgets text".split())
# Words that tell a part beside the text whatever else its name says ("post-comments", "ad-slot") ...
TELLING = COMMENTS | set("sidebar ad ads advert advertisement adverts sponsored promo newsletter cookie cookies breadcrumb breadcrumbs pagination".split())
# ... unless the name is about the state of a page: "has-sidebar", "comments-open".
STATES = set("has with without no not is show hide tag category open closed on off enabled disabled".split())
MOST_LEVELS = 500  # of nesting; elements further in belong to the container at that level
MOST_PARTS = 20  # set aside within one another; those further in share the fate of the last
LEAST_ASIDE_TEXT = 250  # characters outside links from which a part beside the text can be the text after all
LEAST_BESIDE_COMMENTS = 0.1  # of a page's text; with less, the comments are its text


def _aside_kind(tag: str, more: str, in_article: bool) -> str:
    """Why an element stands beside the text: "always", "part", "comments", or "" if it does not, as for words in a line."""
    if tag in ASIDE_TAGS:
        return "" if tag == "header" and in_article else "part" if tag == "form" else "always"
    if tag in ("html", "body", "main") or not more or tag in INLINE and tag not in SPACING:
        return ""
    kind = ""
    for name in " ".join(a or b or c for a, b, c in NAMES.findall(more)).lower().split():
        words = set(re.findall("[a-z]+", name))
        telling = not words.isdisjoint(TELLING) and words.isdisjoint(STATES)
        if telling or not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLACES:
            if not words.isdisjoint(COMMENTS):
                return "comments"
            kind = "part"
    return kind


def _component(tag: str, more: str) -> str:
    found = CLASS.search(more) if more else None
    names = sorted({re.sub(r"\d+", "", c) for c in (found[1] or found[2] or found[3] or "").lower().split()}) if found else []
    return ".".join([tag, *filter(None, names)])


class _Open(NamedTuple):
    """An open element with what holds inside it."""

    tag: str
    path: str  # of the innermost container
    aside: bool
    parts: frozenset[int]  # the open elements that are set aside unless they hold the page's text
    link: bool
    article: int  # the innermost article or main element, 0 if there is none


class _Block(NamedTuple):
    path: str
    text: str
    links: int
    parts: frozenset[int]
    article: int


def _without_asides(blocks: list[_Block], comments: set[int], holders: dict[int, frozenset[int]]) -> list[tuple[str, str, int]]:
    """Blocks outside the parts set aside; a part that holds the article or most of the text is kept."""
    if any(b.parts for b in blocks):
        weight = lambda some: sum(len(b.text) - b.links for b in some)
        counted = [b for b in blocks if comments.isdisjoint(b.parts)]
        if weight(counted) < LEAST_BESIDE_COMMENTS * weight(blocks):
            counted = blocks
        held, articles = Counter(), Counter()
        for b in counted:
            articles[b.article] += weight([b])
            for part in b.parts:
                held[part] += weight([b])
        del articles[0]
        article = max(articles, key=articles.get, default=0)
        most = {part for part, n in held.items() if n >= LEAST_ASIDE_TEXT and 2 * n > weight(counted)}
        kept = most | holders.get(article, frozenset())
        blocks = [b for b in blocks if b.parts <= kept]
    return [b[:3] for b in blocks]


def read_blocks(page: str) -> list[tuple[str, str, int]]:
    """Text blocks in page order, without those set aside: path of the container, text, characters in links."""
    blocks, texts, links = [], [], 0
    comments, holders, opened, still_open = set(), {}, 0, Counter()
    stack = [_Open("", "", False, frozenset(), False, 0)]

    def flush() -> None:
        nonlocal links
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                blocks.append(_Block(stack[-1].path, text, min(links, len(text)), stack[-1].parts, stack[-1].article))
            texts.clear()
            links = 0

    def close(names: set[str], limits: set[str] = frozenset()) -> None:
        """End the innermost open element of these names, unless one of the limits is nearer."""
        if not any(still_open[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                if any(e.tag not in INLINE for e in stack[depth:]) or stack[-1].parts != stack[depth - 1].parts:
                    flush()
                still_open.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in limits:
                return

    for token in TOKENS.finditer(page):
        _, end, tag, more, text = token.groups()
        top = stack[-1]
        if text:
            if not top.aside:
                texts.append(text)
                if top.link:
                    links += len(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in SPACING and texts:
            texts.append(" ")
        if end:
            close({tag})
            continue
        if tag in ENDS:
            close(*ENDS[tag])
        if tag not in INLINE:
            close({"p"})  # a new block ends an open paragraph
            flush()
        if tag in VOID:
            continue
        top = stack[-1]
        path = top.path
        if tag not in INLINE and tag not in TEXT_BLOCKS and len(stack) <= MOST_LEVELS:
            path = f"{path}/{_component(tag, more)}"
        opened += 1
        kind, parts, article = _aside_kind(tag, more, bool(top.article)), top.parts, top.article
        aside = top.aside or kind == "always"
        if kind and not aside and len(top.parts) < MOST_PARTS:
            flush()
            parts |= {opened}
            if kind == "comments":
                comments.add(opened)
        if tag in ("article", "main"):
            article = opened
            holders[article] = parts
        still_open[tag] += 1
        stack.append(_Open(tag, path, aside, parts, top.link or tag == "a", article))
    flush()
    return _without_asides(blocks, comments, holders)


def container_scores(paths: Sequence[str], weights: Sequence[int]) -> dict[str, int]:
    """Text outside links less text in links of each container; nested text counts half per level."""
    scores: dict[str, float] = defaultdict(float)
    for path, score in zip(paths, weights):
        for _ in range(3):
            scores[path] += score
            path, score = path.rpartition("/")[0], score / 2
            if not path:
                break
    return scores


def best_container(paths: Sequence[str], weights: Sequence[int]) -> str | None:
    """Path of the container with the best score, if it is above zero."""
    scores = container_scores(paths, weights)
    best = max(scores, key=scores.get, default=None)
    return best if best and scores[best] > 0 else None


def choose_container(paths: Sequence[str], weights: Sequence[int], voted: Sequence[str]) -> str:
    """The page's best container, or the most voted one that scores nearly as well on this page, widened.

    A page without text outside links takes the first voted container it has, or all its text.
    """
    scores, best = container_scores(paths, weights), best_container(paths, weights)
    least = NEAR_TIE * scores[best] if best else float("-inf")
    chosen = next((path for path in voted if path in scores and scores[path] >= least), best or "")
    return widened(chosen, paths, weights)


def widened(path: str, paths: Sequence[str], weights: Sequence[int]) -> str:
    """The article or main element around a container, else its parents while the text they add is mostly outside links."""
    parts = path.split("/")
    for depth in range(len(parts), 0, -1):
        if parts[depth - 1].partition(".")[0] in ("article", "main"):
            return "/".join(parts[:depth])
    while path:
        parent = path.rpartition("/")[0]
        added = [w for p, w in zip(paths, weights) if f"{p}/".startswith(f"{parent}/") and not f"{p}/".startswith(f"{path}/")]
        if added and sum(added) <= 0:
            break
        path = parent
    return path


def parse_pages(page: Column) -> Column:
    """``best, paths, texts, weights`` of each page: its best container and its text blocks.

    A block has the path of its container and, as weight, its characters less twice those in links.
    """
    @F.pandas_udf("best string, paths array<string>, texts array<string>, weights array<int>")
    def parse(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in pages:
            blocks = read_blocks(page or "")
            paths, weights = [p for p, _, _ in blocks], [len(t) - 2 * n for _, t, n in blocks]
            rows.append((best_container(paths, weights), paths, [t for _, t, _ in blocks], weights))
        return pd.DataFrame(rows, columns=["best", "paths", "texts", "weights"]).astype({"best": object})
    return parse(page)


def chosen_container(paths: Column, weights: Column, voted: Column) -> Column:
    @F.pandas_udf("string")
    def choose(paths: pd.Series, weights: pd.Series, voted: pd.Series) -> pd.Series:
        return pd.Series([choose_container(p, w.tolist(), () if v is None else v) for p, w, v in zip(paths, weights, voted)], dtype=object)
    return choose(paths, weights, voted)


def text_inside(container: Column) -> Column:
    """Blocks of ``texts`` whose container is this one or lies in it, joined by an empty line."""
    inside = F.filter(F.arrays_zip("paths", "texts"),
                      lambda b: F.startswith(F.concat(b["paths"], F.lit("/")), F.concat(container, F.lit("/"))))
    return F.array_join(F.transform(inside, lambda b: b["texts"]), "\n\n")


def extract_main_text(pages: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``page_id, url, text`` for every page; the text is empty if there is none.

    NULL pages are empty. Pages without a readable host use their own best container.
    Repeated rows vote and are returned each; ties go to the first path in order.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = saved(pages.select("page_id", "url", host.alias("host"), parse_pages(F.col("html")).alias("parsed"))
                 .select("page_id", "url", "host", "parsed.*"), "page_blocks")
    votes = (rows.where("best IS NOT NULL AND host <> ''").groupBy("host", F.col("best").alias("path"))
             .agg(F.count(F.lit(1)).alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    winners = saved(votes.withColumn("share", share).where(F.col("share") >= least_share)
                    .groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path"))).alias("ranked"))
                    .select("host", F.col("ranked.path").alias("winners")), "host_paths")
    chosen = rows.join(winners, "host", "left").withColumn("chosen", chosen_container(F.col("paths"), F.col("weights"), F.col("winners")))
    return chosen.select("page_id", "url", text_inside(F.col("chosen")).alias("text"))
