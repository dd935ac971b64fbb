"""Near duplicates, repeated passages and repeated lines against brute force."""

import re

from corpus_rows import documents, odd_texts, ordered, prose

import numpy as np

from ledgerline.llm import near_duplicates
from ledgerline.llm.components import connected
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.repeated_text import remove_repeats


def rank(doc_id):
    return -(2**63) if doc_id is None else doc_id


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_hand(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return ordered((d, len(s), least.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def test_near_duplicates_on_odd_rows(spark):
    assert ordered(near_duplicate_groups(documents(spark)).collect()) == groups_by_hand(odd_texts())


def test_near_duplicates_at_the_threshold(spark):
    # Sets of every small size whose likeness lies around 0.8, and chains of variants.
    rows = []
    for n in range(5, 40):
        words = prose(n, n).split()
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(words[:-1])), (len(rows) + 2, " ".join(words[: -(n // 6) - 1]))]
    chain = prose(99, 120).split()
    rows += [(1000 - i, " ".join(chain[4 * i : 4 * i + 80])) for i in range(8)]
    assert ordered(near_duplicate_groups(documents(spark, rows)).collect()) == groups_by_hand(rows)


def test_sketches_never_overstate_a_difference():
    random = np.random.default_rng(5)
    for size in (0, 1, 7, 60, 1000, 9000):
        for changed in (0, 1, size // 10, size // 4):
            a = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
            b = np.unique(np.concatenate([a[changed:], random.integers(0, 2**63, 2 * changed).astype(np.uint64)]))
            text_no = np.repeat([0, 1], [len(a), len(b)])
            sketches = near_duplicates._sketches(text_no, np.concatenate([a, b]), 2).to_pylist()
            differ = len(np.setxor1d(a, b))
            assert 0.6 * differ - 3 <= near_duplicates.least_difference(*sketches) <= differ


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, n) for n in range(101, 130)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages_on_odd_rows(spark):
    rows, seen, expected, done = odd_texts(), set(), [], {}
    for doc_id, text in sorted(rows, key=lambda r: rank(r[0])):
        if (doc_id, text) not in done:
            data = (text or "").encode()
            gone = bytearray(len(data))
            for i in range(len(data) - 99):
                if (window := data[i : i + 100]) in seen:
                    gone[i : i + 100] = b"\1" * 100
                seen.add(window)
            spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
            done[doc_id, text] = (doc_id, len(data), spans, bytes(c for c, g in zip(data, gone) if not g))
        expected.append(done[doc_id, text])
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(documents(spark)).collect()]
    assert ordered(got) == ordered(expected)


def test_parity_bits_rule_out_unlike_sets_of_many_shingles(spark):
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 2**63, 1800).astype(np.uint64)) for _ in range(2)]
    parities = near_duplicates._parities(np.repeat([0, 1], [len(s) for s in sets]), np.concatenate(sets), 2)
    row = {f"{side}_{name}": int(bits[i]) for i, side in enumerate("ab") for name, bits in zip(near_duplicates.PARITIES, parities)}
    pair = spark.createDataFrame([{**row, "a_n_shingles": len(sets[0]), "b_n_shingles": len(sets[1])}])
    assert pair.where(near_duplicates._may_link(80)).count() == 0
