"""Extract the main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over tags and text slots.  It starts as the tokens
of one page and is aligned with further pages of the host: where they differ in text, it gets a
slot; where one has tokens that the other lacks, an optional group; and where a group follows its
equal, a repeated group.  Text that pages put into the wrapper's slots is summed up by element, so
the wrapper also tells which element holds a host's main text, even for a page whose own article is
shorter than its menus.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on in a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that are never main text, and words that name such parts in a class, id or role.
ASIDE = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "iframe", "menu"}
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu"
                         r"|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social"
                         r"|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
#: An open element that the start of one of these ends.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TEXT = "#text"


def page_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(path, token, text) of a page: the start and end of elements, and texts between them.

    ``path`` is the chain of block elements round the token, each with its class or id.  Scripts,
    styles and comments are left out.  Elements that a page leaves open end where their parents or
    successors make them.
    """
    open_, at = [], 0

    def path() -> str:
        return "/".join(step for _, step in open_ if step)

    def close(depth: int):
        while len(open_) > depth:
            name = open_.pop()[0]
            yield path(), f"</{name}>", ""

    for found in [*TOKEN.finditer(page), None]:
        text = page[at:found.start() if found else len(page)]
        if text:
            yield path(), TEXT, text
        if found is None:
            yield from close(0)
            return
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            yield from close(next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), len(open_)))
            continue
        ended = CLOSES.get(name, set()) | (set() if name in INLINE or name == "br" else {"p"})
        yield from close(next((k for k in range(len(open_) - 1, -1, -1)
                               if open_[k][0] in ended and all(x in INLINE for x, _ in open_[k + 1:])), len(open_)))
        label = " ".join(x.strip("\"'") for x in NAMED.findall(found[4]))
        step = "" if name in INLINE else f"{name}.{label}".replace("/", "|").rstrip(".")
        single = name in VOID or found[4].endswith("/")
        if not single:
            open_.append((name, step))
        yield path(), f"<{step or name}>", ""


def repeated(unit: list[str]) -> str:
    return f"( {' '.join(unit)} )+"


def fold(tokens: list[str], known: frozenset[str] = frozenset()) -> list[str]:
    """Turn an element that follows its equal into one repeated group, from the inside out.

    Elements whose group is in ``known`` are folded even if they occur once.
    """
    out: list[str] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(12, len(out)) + 1):
            unit = out[-size:]
            if not (unit[-1].startswith("</") and unit[0].startswith("<") and unit[0][1] != "/"):
                continue
            group = repeated(unit)
            if out[-size - 1:-size] == [group]:
                del out[-size:]
            elif out[-2 * size:-size] == unit:
                out[-2 * size:] = [group]
            elif group in known:
                out[-size:] = [group]
            else:
                continue
            break
    return out


def align(wrapper: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """Generalise a wrapper so that it also matches ``other``.

    Both are lists of (token or repeated group, whether it is optional).  What only one of them has
    becomes optional.
    """
    out = []
    names = [x for x, _ in wrapper], [x for x, _ in other]
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [(x, p or q) for (x, p), (_, q) in zip(wrapper[a:b], other[c:d])]
        else:
            out += [(x, True) for x, _ in wrapper[a:b] + other[c:d]]
    return out


def expression(wrapper: list[tuple[str, bool]]) -> str:
    """A wrapper as text: ``( a )+`` is a repeated group, ``[ a ]?`` an optional one."""
    out = []
    for optional, items in groupby(wrapper, lambda x: x[1]):
        items = " ".join(x for x, _ in items)
        out.append(f"[ {items} ]?" if optional else items)
    return " ".join(out)


def shape(page: str) -> tuple[list[tuple[str, bool]], dict[str, int]]:
    """The folded tokens of a page, and the length of the text in each block element."""
    tokens, sizes = [], {}
    for path, token, text in page_tokens(page):
        if token == TEXT:
            size = len(text.strip())
            if size:
                sizes[path] = sizes.get(path, 0) + size
                if tokens[-1:] != [TEXT]:
                    tokens.append(TEXT)
        elif token.strip("</>").split(".")[0] not in INLINE | {"br"}:
            tokens.append(token)
    return [(x, False) for x in fold(tokens)], sizes


def merge(parts) -> tuple[list[tuple[str, bool]], dict[str, int]]:
    """Align wrappers one after another and add up what their slots hold."""
    wrapper, total, seen = [], {}, set()
    for items, sizes in parts:
        items = [tuple(x) for x in items]
        if (key := tuple(items)) not in seen:
            seen.add(key)
            if wrapper:
                groups = frozenset(x for x, _ in wrapper + items if x.startswith("( "))
                sides = []
                for side in (wrapper, items):
                    if not any(optional for _, optional in side):
                        side = [(x, False) for x in fold([x for x, _ in side], groups)]
                    sides.append(side)
                items = align(*sides)
            wrapper = items
        for path, size in sizes.items():
            total[path] = total.get(path, 0) + size
    return wrapper, total


def is_aside(path: str) -> bool:
    for step in path.split("/"):
        name, _, label = step.partition(".")
        if name in ASIDE or ASIDE_NAMES.search(label):
            return True
    return False


def main_element(sizes: dict[str, int]) -> str:
    """The innermost element that holds nearly all text outside menus, notices and the like.

    Elements that hold paragraphs side by side are not entered.
    """
    texts = [(p.split("/") if p else [], s) for p, s in sizes.items() if not is_aside(p)]
    path: list[str] = []
    while True:
        own = [(p, s) for p, s in texts if p[:len(path)] == path]
        whole = sum(s for _, s in own)
        inner: dict[str, int] = {}
        for p, s in own:
            if len(p) > len(path) and p[len(path)].split(".")[0] in ("html", "body", "main", "article", "div",
                                                                     "section", "table", "tbody", "tr", "td"):
                inner[p[len(path)]] = inner.get(p[len(path)], 0) + s
        best = max(inner, key=lambda x: (inner[x], x), default=None)
        if best is None or inner[best] < 0.8 * whole:
            return "/".join(path)
        path.append(best)


def main_text(page: str | None, element: str) -> str:
    """The blocks of text of a page inside ``element``, or of the whole page if it has none such."""
    tokens = list(page_tokens(page or ""))
    if not any(path == element or path.startswith(element + "/") for path, _, _ in tokens):
        element = ""
    blocks, block = [], []
    for path, token, text in tokens:
        if token != TEXT:
            if token.strip("</>").split(".")[0] not in INLINE:
                blocks.append("".join(block))
                block = []
        elif (not element or path == element or path.startswith(element + "/")) and not is_aside(path):
            block.append(text)
    blocks.append("".join(block))
    return " ".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def wrappers(pages: DataFrame) -> DataFrame:
    """Infer the wrapper of each host of ``pages(host, html)``: (host, wrapper, element).

    Each task aligns the pages it reads first, so a host of any size leaves one partial wrapper
    for a batch of pages.
    """
    def partial(batches):
        for batch in batches:
            found: dict[str, list] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(host, []).append(shape(page or ""))
            rows = {host: merge(parts) for host, parts in found.items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.string()), pa.array([json.dumps(x) for x in rows.values()], pa.string())],
                ["host", "part"])

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, sizes = merge(json.loads(x) for x in sorted(group["part"]))
        return pd.DataFrame({"host": group["host"][:1], "wrapper": expression(wrapper), "element": main_element(sizes)})

    return (pages.mapInArrow(partial, "host string, part string").groupBy("host")
            .applyInPandas(whole, "host string, wrapper string, element string"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of ``pages(page_id, url, html)``: (page_id, url, text, n_chars).

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.  White
    space inside a block becomes one space, and blocks are joined by one.  A null or empty page has
    an empty text; pages without a host in their url share a wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)),
                      F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    main = wrappers(pages.select("host", "html")).select("host", "element")

    def run(batches):
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [main_text(p, e or "") for p, e in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.join(main, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "element")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
