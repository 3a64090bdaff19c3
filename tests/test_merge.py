from pyspark.sql import functions as F

from salesmart.operators.merge import assign_keys, new_rows, possible_matches, upsert


def test_assign_keys_dense_ordered_and_partition_independent(spark):
    ids = spark.range(0, 1000).select(F.format_string("ID_%04d", F.col("id") * 7 % 1000).alias("nat"))
    expected = {f"ID_{i:04d}": 100 + i + 1 for i in range(1000)}
    for parts in (1, 3, 16):
        got = {r.nat: r.k for r in assign_keys(ids, "k", ["nat"], 100, num_partitions=parts).collect()}
        assert got == expected


def test_assign_keys_empty_input(spark):
    empty = spark.createDataFrame([], "nat string")
    assert assign_keys(empty, "k", ["nat"], 5).count() == 0


def test_new_rows_drops_null_keys_and_known_keys(spark):
    src = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    tgt = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in new_rows(src, tgt, ["k"]).collect()] == ["b"]


def test_upsert_overwrites_update_columns_even_with_null(spark):
    tgt = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, v string, keep int")
    src = spark.createDataFrame([("a", None, 9), ("c", "z", 3)], "k string, v string, keep int")
    got = {r.k: (r.v, r.keep) for r in upsert(tgt, src, ["k"], ["v"]).collect()}
    assert got == {"a": (None, 1), "b": ("y", 2), "c": ("z", 3)}


def test_matches_are_found_without_shuffling_the_large_side(spark):
    stored = spark.range(200_000).select(F.concat(F.lit("T"), "id").alias("transaction_id"), "id")
    batch = spark.range(0, 400_000, 1000).select(F.concat(F.lit("T"), "id").alias("transaction_id")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    found = possible_matches(stored, batch, "transaction_id")
    ids = {r.id for r in found.select("id").collect()}
    assert ids >= set(range(0, 200_000, 1000)) and len(ids) < 400
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
