"""Skew-safe sequence operators against brute-force Python."""

import random

from ledgerline.operators.ordered import max_before, next_in_order


def test_next_in_order_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    # Key 1 is hot: most rows belong to it, so it spans several range slices.
    for i in range(400):
        rows.append((1, i * 3 + rnd.randint(0, 2), rnd.randint(0, 99)))
    for k in range(2, 40):
        for i in range(rnd.randint(1, 5)):
            rows.append((k, i, rnd.randint(0, 99)))
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {(r.k, r.o): r.next_v for r in next_in_order(df, ["k"], ["o"], ["v"], num_slices=6).collect()}
    want = {}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        for i, (o, _) in enumerate(items):
            want[(k, o)] = items[i + 1][1] if i + 1 < len(items) else None
    assert got == want


def test_max_before_is_a_strict_prefix_maximum(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(-1000, 1000)) for i in range(500)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.m for r in max_before(df, ["o"], "v", "m", num_slices=5).collect()}
    ordered = sorted(rows)
    best = None
    want = {}
    for o, v in ordered:
        want[o] = best
        best = v if best is None else max(best, v)
    assert got == want
