"""Distributed ranks against a brute-force count on built rows (made up for the test)."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesgrid.operators.ranking import ranked_running_sum


def test_ranks_and_running_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for cid in range(600):
        group = 1 if cid < 400 else rng.choice([2, 3, None])  # group 1 is hot
        rows.append((group, cid, Decimal(rng.choice([5, 7, 7, 11, 13])) + Decimal(cid % 3) / 10))
    df = spark.createDataFrame(rows, "g long, cid long, v decimal(18,4)")
    got = {
        (r.g, r.cid): (r.rank, r.running, r.group_total)
        for r in ranked_running_sum(df, ["g"], [F.col("v").desc(), F.col("cid")], "v", partitions=7).collect()
    }
    assert len(got) == len(rows)
    for g, cid, v in rows:
        mates = [(v2, c2) for g2, c2, v2 in rows if g2 == g]
        ahead = [(v2, c2) for v2, c2 in mates if (v2 > v) or (v2 == v and c2 <= cid)]
        assert got[(g, cid)] == (len(ahead), sum(x for x, _ in ahead), sum(x for x, _ in mates))
