"""The main text of web pages, from the container that the pages of a host agree on.

Each page votes for the smallest container that still holds most of its running text, named by a
general path of tags and classes. Pages of one host share a layout, so the path with the most votes
is where their articles stand. It is widened to the smallest container that also holds the running
text beside it, such as a title or a lead, unless that text is the same on all pages of the host.
Every page is then read again at its host's path; a page without such a container gives all its
running text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.session import checkpoint_root
from streamfit.sources.tables import read_table

#: Share of a page's running text that a container must hold to be the start of the search.
MOST = 0.8

#: Elements whose content is never running text.
SKIPPED = frozenset("head title script style noscript template nav footer aside form button select textarea iframe svg canvas object audio video dialog menu".split())
#: Elements whose content is raw text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
CONTAINERS = frozenset("body main article section div td".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text. A class of several words, such as "search-and-rescue", marks them as something else only if half of its words do.
TEXT = frozenset("p li h1 h2 h3 h4 h5 h6 blockquote pre dd dt figcaption span em strong b i a".split())
#: Elements that end without an end tag where one of these begins, unless a list or table within them is open.
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"])}
ENDS = frozenset().union(*ENDED_BY.values())
NESTING = frozenset("ul ol dl table".split())
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 100
#: Tables of hosts with at most so many rows (about 100 bytes each) are broadcast.
BROADCAST_HOSTS = 200_000
#: Words in a class, id or role that mark a part of the page that isn't the article.
ASIDE = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget footer "
                  "masthead cookie cookies consent gdpr notice notices popup modal overlay comment comments respond disqus share sharing social related recommended newsletter subscribe "
                  "subscription signup login search pagination pager toolbar skip hidden complementary contentinfo".split())

# An unclosed tag ends where the next one begins, so no text is read twice.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|(?=<))|<[!?][^<>]*+>?|[^<]+|<", re.S)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
_NAME = re.compile(r"[a-z]+", re.I)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_ARTICLE = re.compile(r"/article(?:\.[^/]*)?$")
_VOTE = pa.schema([("host", pa.string()), ("path", pa.string()), ("wider", pa.string()), ("added", pa.int64())])


def _is_aside(tag: str, marks: list[tuple[str, str]], attributes: str, inside: Counter) -> bool:
    if tag in SKIPPED or tag == "header" and not inside["article"] and not inside["main"]:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    kinds = [[w.lower() for w in _NAME.findall(_CAMEL.sub(" ", kind))] for _, value in marks for kind in value.split()]
    names = {w for kind in kinds for w in kind}
    if tag in TEXT:
        return any(kind and 2 * sum(w in ASIDE for w in kind) >= len(kind) for kind in kinds) or bool(_HIDDEN.search(attributes))
    return not names.isdisjoint(ASIDE) or "header" in names and tag in CONTAINERS or bool(_HIDDEN.search(attributes))


def blocks(html: str) -> Iterator[tuple[tuple[int, ...], dict[int, str], str]]:
    """The pieces of running text in page order, with the numbers of the containers around each.

    The dictionary, the same one for the whole page, gives each container's path. A piece is a text
    between tags, or a space where a block ends.
    """
    paths: dict[int, str] = {0: ""}
    stack: list[tuple[str, int | None, bool]] = []  # tag, container's number, whether it isn't running text
    inside = Counter()  # how often each tag is on the stack
    around, skipping, at = (0,), 0, 0

    def close(tag: str) -> None:
        nonlocal around, skipping
        name = ""
        while name != tag:
            name, number, aside = stack.pop()
            inside[name] -= 1
            skipping -= aside
            if number is not None:
                around = around[:-1]

    while found := _TOKEN.match(html, at):
        at = found.end()
        tag = found[2]
        if tag is None:
            if not skipping and html[found.start()] != "<" or found[0] == "<":
                if not skipping:
                    yield around, paths, unescape(found[0])
            continue
        tag = tag.lower()
        if not skipping and tag not in INLINE:
            yield around, paths, " "
        if found[1]:
            if inside[tag]:
                close(tag)
            continue
        if inside["p"] and tag not in INLINE and tag not in VOID:
            close("p")
        for name, _, _ in reversed(stack[-20:]) if tag in ENDS else ():
            if name in NESTING:
                break
            if tag in ENDED_BY.get(name, ()):
                close(name)
                break
        if tag in VOID or found[3].endswith("/") and tag in ("path", "use"):
            continue
        if tag == "body":  # ends a head that was left open
            stack.clear()
            inside.clear()
            skipping, around = 0, (0,)
        marks = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _MARK.finditer(found[3])] if found[3] else []
        aside = _is_aside(tag, marks, found[3], inside)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in CONTAINERS and len(around) < DEEPEST:
            number = len(paths)
            kind = next((value.split()[0] for name, value in marks if name == "class" and value.split()), "")
            paths[number] = f"{paths[around[-1]]}/{tag}" + (f".{re.sub('[0-9]+', '', kind)}" if kind else "")
            stack.append((tag, number, aside))
            around += (number,)
        elif aside or tag not in INLINE and tag not in ("p", "li", "br"):
            stack.append((tag, None, aside))
        else:
            continue
        inside[tag] += 1
        skipping += aside


def containers(html: str) -> list[tuple[str, int]]:
    """The path of the page's main container, then those of the wider ones that hold running text beside it.

    The main container holds most of the running text, and what stands directly in a container around
    it, such as a title above the body of an article. An `article` element is taken whole. Each wider
    container comes with a hash of the text that it adds; the last one holds all running text.
    """
    held, total, paths, pieces = defaultdict(int), 0, {0: ""}, []
    for around, paths, text in blocks(html):
        if text := text.strip():
            total += len(text)
            pieces.append((around, text))
            for number in around:
                held[number] += len(text)
    best = max((n for n in held if held[n] >= MOST * total), key=lambda n: (paths[n].count("/"), -n), default=0)
    chain = next((around[:around.index(best) + 1] for around, _ in pieces if best in around), (0,))
    chain = chain[:next((i for i, n in enumerate(chain, 1) if _ARTICLE.search(paths[n])), len(chain))]
    common = [sum(a == b for a, b in zip(around, chain)) for around, _ in pieces]
    depth = min((n for n, (around, _) in zip(common, pieces) if n == len(around)), default=len(chain))
    added = defaultdict(list)
    for n, (_, text) in zip(common, pieces):
        if n < min(depth, len(chain)):
            added[n].append(text)
    wider = [(paths[chain[n - 1]], zlib.crc32("\n".join(added[n]).encode("utf-8", "replace"))) for n in sorted(added, reverse=True)]
    return [(paths[chain[min(depth, len(chain)) - 1]], 0), *wider]


def best_path(html: str) -> str:
    """The path of the smallest container that holds all of the page's running text; empty if there is none."""
    return containers(html)[-1][0]


def text_at(html: str, path: str) -> str | None:
    """The text of all containers with that path, or nothing if the page has none."""
    parts, seen = [], {0: ""}
    for around, seen, text in blocks(html):
        if any(seen[n] == path for n in around):
            parts.append(text)
    return " ".join("".join(parts).split()) if path in seen.values() else None


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host, found[0][0], *each) for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()) for found in [containers(html)] for each in found]
        yield pa.RecordBatch.from_pylist([dict(zip(_VOTE.names, row)) for row in rows], schema=_VOTE)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist()):
            text = text_at(html, path) if path else None
            texts.append(text or text_at(html, best_path(html)) or "")
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """For each page: `page_id`, `url` and `text`, the article without what surrounds it.

    Character references are decoded, white space becomes one space, and blocks are joined by one
    space in page order. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, inside the article too.

    A null or empty `html` gives an empty text. A null `url` counts as a host of its own. Other columns
    are ignored, and repeated rows, or rows without a `page_id`, each get their result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string, wider string, added long").where("path <> ''")
    counted = votes.groupBy("host", "path", "wider").agg(F.count(F.lit(1)).alias("n"), (F.min("added") < F.max("added")).alias("differs"))
    # A wider container is left out only if it adds the same text to several pages.
    holds = F.expr("wider = path OR differs OR n = 1")
    widest = counted.groupBy("host", "path").agg(F.max(F.when(F.expr("wider = path"), F.col("n"))).alias("n"), F.min_by("wider", F.when(holds, F.length("wider"))).alias("wider"))
    checkpoint_root(pages.sparkSession)
    chosen = widest.groupBy("host").agg(F.max_by("wider", F.struct("n", "path")).alias("path")).checkpoint()
    if chosen.count() <= BROADCAST_HOSTS:  # then pages stay where they are, however many a host has
        chosen = F.broadcast(chosen)
    return pages.join(chosen, "host", "left").select("page_id", "url", "html", "path").mapInArrow(_extract, "page_id long, url string, text string")


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
