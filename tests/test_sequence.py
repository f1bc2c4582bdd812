import random

import pandas as pd
from pyspark.sql import functions as F

from starmart.operators.sequence import dense_keys, neighbour_values, running_sums


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{rnd.randint(0, 20)}" for _ in range(n - 260)]
    rnd.shuffle(keys)
    return [(k, i, rnd.randint(0, 5), rnd.choice(["a", "b", None])) for i, k in enumerate(keys)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, o long, v long, c string").repartition(7)


def test_running_sums_match_brute_force(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = {r["o"]: (r["v_running"]) for r in
           running_sums(df, ["g"], ["o"], ["v"], F.floor(F.col("o") / 13), inclusive=True).collect()}
    excl = {r["o"]: (r["v_running"]) for r in
            running_sums(df, ["g"], ["o"], ["v"], F.floor(F.col("o") / 13), inclusive=False).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "o", "v", "c"]).sort_values("o")
    pdf["gk"] = pdf["g"].fillna("\0")
    pdf["cum"] = pdf.groupby("gk")["v"].cumsum()
    for o, cum, v in zip(pdf["o"], pdf["cum"], pdf["v"]):
        assert got[o] == cum
        assert excl[o] == cum - v


def test_neighbours_match_brute_force(spark):
    rows = _rows(seed=5)
    df = _frame(spark, rows)
    block = F.floor(F.col("o") / 11)
    prev = {r["o"]: (r["previous_exists"], r["previous_c"]) for r in
            neighbour_values(df, ["g"], ["o"], ["c"], block).collect()}
    nxt = {r["o"]: (r["next_exists"], r["next_c"]) for r in
           neighbour_values(df, ["g"], ["o"], ["c"], block, direction="next").collect()}
    among = {r["o"]: (r["p_exists"], r["p_o"]) for r in
             neighbour_values(df, ["g"], ["o"], ["o"], block, prefix="p_", among=F.col("v") >= 3).collect()}
    groups = {}
    for g, o, v, c in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(g, []).append((o, v, c))
    for members in groups.values():
        for i, (o, v, c) in enumerate(members):
            assert prev[o] == ((True, members[i - 1][2]) if i else (False, None))
            assert nxt[o] == ((True, members[i + 1][2]) if i + 1 < len(members) else (False, None))
            earlier = [m for m in members[:i] if m[1] >= 3]
            assert among[o] == ((True, earlier[-1][0]) if earlier else (False, None))


def test_dense_keys_are_gap_free_and_partition_independent(spark):
    rnd = random.Random(9)
    values = rnd.sample(range(10_000), 500)
    df = spark.createDataFrame([(v, f"x{v}") for v in values], "o long, name string")
    one = {r["name"]: r["k"] for r in dense_keys(df.repartition(1), ["o"], "k", partitions=1).collect()}
    many = {r["name"]: r["k"] for r in dense_keys(df.repartition(16), ["o"], "k", partitions=16).collect()}
    expected = {f"x{v}": i + 1 for i, v in enumerate(sorted(values))}
    assert one == expected and many == expected


def test_dense_keys_order_text_by_bytes_with_null_first(spark):
    codes = ["85123a", "85123A", "ADJ", "10002", None, "É1", "Z"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r["code"] for r in dense_keys(df, ["code"], "k").orderBy("k").collect()]
    assert got == [None] + sorted([c for c in codes if c is not None], key=lambda s: s.encode("utf-8"))
