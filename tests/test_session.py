"""Broadcasting lookups only behind a size check."""

from welltally.session import broadcast_if_small, estimated_bytes


def _hinted(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_small_lookup_is_broadcast_and_large_one_is_not(spark, tmp_path):
    path = str(tmp_path / "lookup.parquet")
    spark.range(5000).selectExpr("id", "cast(id as string) as name").write.parquet(path)
    table = spark.read.parquet(path)
    size = estimated_bytes(table)
    assert size > 0
    assert _hinted(broadcast_if_small(table, limit=size))
    assert not _hinted(broadcast_if_small(table, limit=size - 1))
    # Joins still give the same rows either way.
    left = spark.range(0, 10000, 7).withColumnRenamed("id", "k")
    a = left.join(broadcast_if_small(table, limit=size), left.k == table.id).count()
    b = left.join(broadcast_if_small(table, limit=0), left.k == table.id).count()
    assert a == b == len(range(0, 5000, 7))
