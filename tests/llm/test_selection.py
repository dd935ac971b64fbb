"""URL verdicts, resampling towards a target, and ranked search, against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from corpus_rows import documents, odd_texts, ordered, prose

from ledgerline.llm import ranked_search, resampling, url_filter
from ledgerline.llm.ranks import ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# ---------------------------------------------------------------------------
# Addresses


@pytest.mark.parametrize(
    "url, host, path",
    [
        ("HTTP://WWW.Example.ORG/A/b?c=://d/e#f", "www.example.org", "/A/b"),
        ("https://example.org?x=/y", "example.org", ""),
        ("//example.org/a", "", ""),
        ("a://É.org:80#/b", "É.org:80", ""),
        ("://", "", ""),
        ("", "", ""),
        (None, "", ""),
    ],
)
def test_host_and_path(url, host, path):
    assert url_filter.host_and_path(url) == (host, path)


def test_terms_count_between_boundaries_only():
    vocabulary = url_filter.Vocabulary(strict=("casino", "xxx"), soft=("free", "bet", "bets"))
    assert vocabulary.terms("casino24.com/free-bets_bet/free") == (["casino"], ["bet", "bets", "free"])
    assert vocabulary.terms("casinos.org/betty/carefree/xxxl/éxxx") == ([], [])
    assert vocabulary.terms("") == url_filter.Vocabulary((), ()).terms("casino") == ([], [])


def test_verdicts_of_rules_and_terms(spark):
    rules = {"org/": "allow", "a.org/en/": "block", "a.org/en/1": "allow", "net/de/": "block", "b.a.org/": "block"}
    pages = [
        (1, "http://a.org/de/casino", "org/", "allow"),
        (2, "http://www.a.org/en/2", "a.org/en/", "block"),
        (3, "http://a.org/en/12", "a.org/en/1", "allow"),
        (4, "http://aa.org/en/2", "org/", "allow"),
        (5, "http://a.org", None, "allow"),
        (6, "http://b.a.org/en/2", "a.org/en/", "block"),
        (7, "http://x.com/my%2Dcasino/", None, "block"),
        (8, "http://cheap-stays.com/", None, "allow"),
        (8, "http://cheap-stays.com/", None, "allow"),
        (9, "http://cheap-pills.com/", None, "block"),
        (10, "http://cheap.com/cheap/cheap?pills", None, "allow"),
        (None, None, None, "allow"),
        (11, "http://c.net/" + "d" * 100_000, None, "allow"),
    ]
    frame = spark.createDataFrame([(p, u, "h", "v") for p, u, _, _ in pages], "page_id bigint, url string, host string, verdict string")
    got = url_filter.judge(frame, rules).select("page_id", "rule", "verdict").collect()
    assert ordered(got) == ordered((p, r, v) for p, _, r, v in pages)
    assert url_filter.judge(frame.limit(0), rules).count() == 0


# ---------------------------------------------------------------------------
# Resampling


def drawn_by_hand(docs, target, percent, n, buckets, min_words):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + k]).encode()) % buckets for k in range(1, n + 1) for i in range(len(w) - k + 1)]

    source, wanted = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for b, s in source.items()}
    rows = []
    for i, text in docs:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[5] = rank
    return rows


@pytest.mark.parametrize("n", [1, 3])
def test_resampling_equals_scoring_by_hand(spark, n):
    # Equal ids of different texts have no defined order, so the made-up second text of id 3 is left out.
    docs = [r for r in odd_texts() if r[1] != "another text under the same id"] + [(100 + i, prose(i, 25 + i, 60)) for i in range(60)]
    target = [prose(7, 50, 60), None, "", prose(9, 50, 60)]
    bench = spark.createDataFrame([(1, t) for t in target], "doc_id int, text string")
    got = resampling.resample(documents(spark, docs), bench, percent=40, n=n, buckets=500).collect()
    assert ordered(got) == ordered(drawn_by_hand(docs, target, 40, n, 500, 20))


def test_resampling_prefers_texts_like_the_target(spark):
    alike = [(i, prose(i, 80, 2)) for i in range(100)]
    other = [(i, prose(i, 80, 2).upper().replace("W", "Q")) for i in range(100, 200)]
    bench = spark.createDataFrame([(prose(1000 + i, 80, 2),) for i in range(20)], "text string")
    got = resampling.resample(documents(spark, alike + other), bench, percent=25, n=1).where("rank is not null").collect()
    assert len(got) == 50 and sum(r.doc_id < 100 for r in got) >= 45


def test_resampling_of_empty_tables(spark):
    docs, bench = documents(spark), documents(spark).limit(0)
    assert resampling.resample(bench, docs).count() == 0
    assert resampling.resample(docs, bench, percent=100).where("rank is not null").count() == sum(len(words(t)) >= 20 for _, t in odd_texts())


def test_ranks_go_on_over_ranges(spark):
    values = [(i * 7919) % 1000 for i in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "v int")
    got = sorted((r.place, r.v) for r in ranked(frame, [frame.v.desc()], "place").collect())
    assert got == list(enumerate(sorted(values, reverse=True), 1))


# ---------------------------------------------------------------------------
# Search


def found_by_hand(docs, queries, top):
    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c in counts:
            length = 50 + 50 * sum(c.values()) * n_docs // n_words
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in set(words(text)) if c[t]}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


@pytest.mark.parametrize("top", [3, 50])
def test_search_equals_scoring_every_document(spark, monkeypatch, top):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 100)
    docs = odd_texts() + [(100 + i, prose(i, 5 + i * 3, 80)) for i in range(300)] + [(1000 + i, prose(8, 60, 80)) for i in range(100)]
    queries = [(i, prose(i * 3, 4 + i, 80)) for i in range(30)] + [(1, "na na one two"), (1, "na na one two"), (None, "漢字 CAFÉ"), (7, None), (8, "..."), (9, "absent"), (10, prose(5, 6000))]
    bench = spark.createDataFrame(queries, "item_id int, text string")
    index = ranked_search.build_index(documents(spark, docs))
    got = ordered(ranked_search.search(index, bench, top).collect())
    assert got == ordered(found_by_hand(docs, queries, top))


def test_search_of_empty_tables(spark):
    bench = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    index = ranked_search.build_index(documents(spark).limit(0))
    assert ranked_search.search(index, bench).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark)), bench.limit(0)).count() == 0
