"""The main text of web pages, from how text is distributed over their lines.

Markup is stripped into one line for each block element.  Lines of menus,
notices, forms and the like weigh nothing, and if a page marks its article,
neither do lines outside it.  The lengths of the remaining lines are summed
over a sliding window: text surges where the sum leaves zero and dives where
it returns.  A stretch between two such points is dense if its lines are long
enough beside those of the stretch with the most text.  The main text runs from
the first dense stretch to the last, without the lines that weigh nothing.  So
neither a long aside nor a short line between two asides ends or thins the text.

Parts are told by their element or by a word in their class, id or role.  Within
an article only a whole name counts, and paragraphs and headings stay unless they
are named as adverts.

NULL, empty and text-free pages give an empty text.  A tag that the page's end cuts
off is left out.  Rows are independent; the time follows the length of a page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.textbytes import chunks

WINDOW = 5  # lines
DENSE = 0.25  # least length of a stretch's lines on average, as a share of that in the largest stretch

# A quote opens a value only after "="; one that never closes is taken as a plain character.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# A tag, or a whole part that never holds text. An svg may close itself; the page may end within a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements inside a line of text; all others start a new line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav aside footer form button dialog menu".split())
# Words in a class, id or role that mark a part as something other than the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising promo promotion sponsor sponsored".split())
# Elements that hold the running text of an article.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "head", "body", *ARTICLE):
        return False
    names = " ".join(" ".join(m) for m in NAMED.findall(attributes)).lower()
    if in_article:
        return not (ADVERT_NAMES if tag in RUNNING else ASIDE_NAMES).isdisjoint(names.split())
    return any(word in ASIDE_NAMES or word == "header" for word in re.split(r"[^a-z]+", names))


def text_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The page's lines: text, whether it is beside the main text, whether it is in an article."""
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    article = 0
    skipped, depth = "", 0  # the element being skipped, and how many of its name are open

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, bool(skipped), article > 0))

    at = 0
    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if skipped:
            if tag in ARTICLE and not closing and not article:
                skipped = ""  # an unclosed part ends where the article starts
            elif tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    end_line()
                    skipped = ""
                continue
            else:
                continue
        if tag in ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        elif not closing and tag not in VOID and _is_aside(tag, m[4], article > 0):
            end_line()
            skipped, depth = tag, 1
    parts.append(page[at:])
    end_line()
    return lines


def main_span(lengths: np.ndarray, window: int = WINDOW) -> tuple[int, int]:
    """First line of the first dense stretch between a surge and a dive, and end line of the last one."""
    sums = np.convolve(lengths, np.ones(window, dtype=np.int64))  # sums[i]: lines i - window + 1 to i
    busy = np.concatenate([[0], (sums > 0).astype(np.int8), [0]])
    surges, dives = np.flatnonzero(np.diff(busy) > 0), np.flatnonzero(np.diff(busy) < 0)
    if not len(surges):
        return 0, 0
    ends = np.minimum(dives, len(lengths))
    within = lambda values: np.concatenate([[0], np.cumsum(values)])[ends] - np.concatenate([[0], np.cumsum(values)])[surges]
    text = within(lengths)
    density = text / within(lengths > 0)
    dense = density >= DENSE * density[np.argmax(text)]
    return int(surges[dense][0]), int(ends[dense][-1])


def main_text(page: str | None) -> str:
    lines = text_lines(page or "")
    marked = any(article and not beside for _, beside, article in lines)
    weights = [0 if beside or marked and not article else len(text) for text, beside, article in lines]
    if marked:  # nothing outside the article weighs in, so gaps inside it do not end the text
        lines = [line for line, weight in zip(lines, weights) if weight]
        weights = [weight for weight in weights if weight]
    first, end = main_span(np.array(weights, dtype=np.int64)) if weights else (0, 0)
    return "\n".join(lines[i][0] for i in range(first, end) if weights[i])


def extract(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), page: str = "html") -> DataFrame:
    """The ``keep`` columns, then ``text``: the main text of each page, one line for each block."""
    fields = [*pages.select(*keep).schema.fields, T.StructField("text", T.StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_page"):
            texts = [main_text(p) for p in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[f.name for f in fields])

    return pages.select(*keep, pages[page].alias("_page")).mapInArrow(run, T.StructType(fields))
