from usagebook.functions.numbering import numbered


def test_gapless_in_key_order(spark):
    rows = spark.range(1000, numPartitions=7).selectExpr("id * 7919 % 1000 as k")
    got = numbered(rows, "k", first=5, column="n").collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 5) for k in range(1000)]
    assert numbered(rows.where("k < 0"), "k").count() == 0
