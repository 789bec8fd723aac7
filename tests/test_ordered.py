"""Two-level ordered helpers against direct computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from blendstream.operators.ordered import (
    neighbours_in_order, positions_by_value, running_sum_in_order, top_k_per_group,
)


def test_positions_by_value_are_a_valid_ranking(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice([1, 2, 2, 3, 5])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    out = positions_by_value(df, ["g"], "v", ["id"], rows_per_block=7).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["v"], r["position"]))
    for g, pairs in by_group.items():
        assert sorted(p for _, p in pairs) == list(range(1, len(pairs) + 1))
        pairs.sort(key=lambda x: x[1])
        assert [v for v, _ in pairs] == sorted(v for v, _ in pairs)


def test_top_k_matches_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xyz"), f"p{i:03d}", rng.randint(0, 30)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, p string, s int")
    got = {(r["g"], r["rank"]): r["p"]
           for r in top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("p")], 3, ["p"], buckets=5).collect()}
    for g in "xyz":
        expected = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [got[(g, k)] for k in (1, 2, 3)] == [r[1] for r in expected]


def test_running_sum_and_neighbours_cross_blocks(spark):
    keys = sorted(random.Random(1).sample(range(1, 5000), 200))
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, w long")
    sums = {r["k"]: r["acc"] for r in running_sum_in_order(df, "k", F.col("w"), "acc", block_size=97).collect()}
    acc = 0
    for k in keys:
        acc += k % 7
        assert sums[k] == acc
    nb = {r["k"]: (r["_prev"], r["_next"]) for r in neighbours_in_order(df, "k", block_size=97).collect()}
    for i, k in enumerate(keys):
        assert nb[k] == (keys[i - 1] if i else None, keys[i + 1] if i + 1 < len(keys) else None)


def test_neighbours_per_key_across_blocks(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), rng.randint(0, 400), i, rng.choice([None, 1, 2])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, o long, v int")
    from blendstream.operators.ordered import neighbours_per_key
    out = neighbours_per_key(df, ["k"], ["t", "o"], F.floor(F.col("t") / 37), ["v", "o"]).collect()
    got = {r["o"]: (r["prev_o"], r["next_o"], r["prev_v"], r["is_first"]) for r in out}
    for k in "ab":
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            prev = seq[i - 1] if i else None
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            assert got[r[2]] == (prev[2] if prev else None, nxt[2] if nxt else None,
                                 prev[3] if prev else None, i == 0)
