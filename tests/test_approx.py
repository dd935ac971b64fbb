"""Approximate distinct counts: exact for small groups, within 5% for large ones."""

from pyspark.sql import functions as F

from ledgerline.plans.common import approx_distinct_exact_when_small


def test_small_groups_exact_and_large_groups_close(spark):
    # Group g has 10**g distinct values (1 to 100,000), each repeated three times, plus NULLs.
    parts = []
    for g in range(6):
        n = 10**g
        parts.append(spark.range(0, 3 * n).select(F.lit(g).alias("g"), (F.col("id") % n * 7919).alias("v")))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    df = df.unionByName(spark.range(5).select(F.lit(2).alias("g"), F.lit(None).cast("bigint").alias("v")))
    got = {r.g: r.approx for r in approx_distinct_exact_when_small(df, ["g"], "v").collect()}
    for g in range(6):
        n = 10**g
        if n < 1000:
            assert got[g] == n
        else:
            assert abs(got[g] - n) <= 0.05 * n
