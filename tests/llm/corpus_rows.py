"""Documents that the corpus tests build; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, words string, shard int, key string, component string"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    words = [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}w{rng.randrange(vocabulary)}" for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts with copies, near copies, shared passages, and every odd case."""
    base, shared = prose(1, 240), prose(2, 60)
    near = base.replace(base.split()[100], "changed", 1)
    rows = [
        (1, base),
        (2, near),
        (3, base),
        (3, base),  # a repeated row
        (3, "another text under the same id"),
        (4, prose(3, 100) + "\n" + shared),
        (5, shared + "\n" + prose(4, 90)),
        (6, None),
        (7, ""),
        (8, " \t\n "),
        (9, "one two"),
        (10, "one two"),
        (11, "x" * 40_000),
        (12, "na " * 3000),
        (13, "Ünïcödé 漢字 😀 café bar it's 12'345 we'll  go\r\n\r\n end  "),
        (14, prose(5, 6000)),
        (None, prose(6, 50)),
        (None, None),
    ]
    return rows


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """The documents table with extra columns whose names the operators use themselves."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame(
        [(i, t, None if n % 5 == 0 else "en", f"src{n % 3}", None if t is None else len(t), n, "w", 1, "k", "c") for n, (i, t) in enumerate(rows)],
        SCHEMA,
    ).repartition(3)


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
