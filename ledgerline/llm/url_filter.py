"""Web addresses judged by what their host and path say.

A vocabulary gives terms that address pages nobody wants to train on: strict terms settle
the matter by themselves, soft ones only together.  An Aho-Corasick automaton finds all
terms of an address in one pass; a term counts if no letter stands right before or after
it, so ``sussex`` holds no ``sex``.  One strict term, or two different soft ones, block an
address.

Rules for hosts come first: a rule such as ``example.org/blog/`` fits the host, all its
subdomains, and paths that begin like its own.  Of several fitting rules the longest wins.

A NULL address, or one without ``://``, has neither host nor path: no rule fits it and it
is allowed.  Every row is judged by itself, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Terms that mark an address by themselves.
STRICT = (
    "porn", "porno", "xxx", "nsfw", "hentai", "milf", "blowjob", "escort", "escorts", "camgirls", "sexcam", "sexshop",
    "casino", "casinos", "jackpot", "sportsbook",
    "viagra", "cialis", "tramadol",
    "warez", "keygen", "malware", "phishing", "botnet", "spam",
)

# Terms that mark an address if there are several of them.
SOFT = (
    "adult", "adults", "x", "sex", "sexy", "nude", "nudes", "naked", "erotic", "erotik", "cams", "dating", "hot", "girls",
    "bet", "bets", "betting", "gambling", "poker", "roulette", "slots", "lottery", "bonus",
    "pill", "pills", "pharmacy", "diet", "cheap", "free", "discount", "replica", "loan", "loans", "payday",
    "crack", "cracked", "torrent", "torrents", "serial",
    "ad", "ads", "adserver", "banner", "banners", "popup", "click", "track", "tracker", "tracking", "doorway", "linkfarm",
)

_LOWER = {c: c + 32 for c in range(65, 91)}
_PARTS = re.compile(r"([^/?#]*)([^?#]*)")


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands between ``://`` and the path, in lower case, and the path up to a query or fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = _PARTS.match(rest).groups()
    return host.translate(_LOWER), path


class Vocabulary:
    """Finds the strict and soft terms of an address."""

    def __init__(self, strict: Collection[str] = STRICT, soft: Collection[str] = SOFT):
        self.strict = frozenset(strict)
        self.automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()

    def terms(self, text: str) -> tuple[list[str], list[str]]:
        """Different strict terms and different soft terms of ``text``, each sorted."""
        found = set()
        for last, term in self.automaton.iter(text) if len(self.automaton) else ():
            first = last - len(term) + 1
            if not (first and text[first - 1].isalpha()) and not text[last + 1 : last + 2].isalpha():
                found.add(term)
        return sorted(found & self.strict), sorted(found - self.strict)


class Rules:
    """Host rules by host, so an address costs one look-up for each label of its host."""

    def __init__(self, rules: Mapping[str, str]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting rule with its verdict; of equally long ones that of the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and len(rule) > len(best[0] or ""):
                    best = rule, verdict
            host = host.partition(".")[2]
        return best


def judge(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    strict: Collection[str] = STRICT,
    soft: Collection[str] = SOFT,
    soft_needed: int = 2,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, strict_terms, soft_terms.

    ``rules`` gives "allow" or "block" for hosts with a path, such as ``{"example.org/blog/": "allow"}``.
    Rules and terms travel with each task, so they should stay below some hundred thousand.
    """
    rules = dict(rules or {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, listed = Vocabulary(strict, soft), Rules(rules)
        for batch in batches:
            rows = []
            for address in batch.column(1).to_pylist():
                host, path = host_and_path(address)
                certain, doubtful = vocabulary.terms(unquote(host + path).lower())
                rule, verdict = listed.match(host, path)
                verdict = verdict or (BLOCK if certain or len(doubtful) >= soft_needed else ALLOW)
                rows.append((host, path, rule, verdict, certain, doubtful))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["page_id", *names])

    names = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    types = [pa.string()] * 4 + [pa.list_(pa.string())] * 2
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
