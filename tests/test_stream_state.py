"""State of streams stays small over many micro-batches, and exact whatever the batches are."""

from pathlib import Path

import pytest

from salesmart import schemas
from salesmart.plans import expected_changes
from salesmart.plans.scenarios import read_input
from salesmart.streaming import state, statuses
from tests.helpers import duck, rows, same_multiset

NUMBERS = schemas.schema_of("k STRING, n BIGINT")


def summed(df):
    return df.groupBy("k").agg({"n": "sum"}).toDF("k", "n")


def folders(root):
    return len(list(Path(root).glob("batch=*/try=*/_COMPLETE")))


def test_folders_stay_few_and_rows_whole(spark, scratch):
    root, most = f"{scratch}/state", 0
    for batch in range(70):
        state.merge_batches(spark, root, NUMBERS, batch, summed)
        state.write_batch(spark.createDataFrame([("all", 1), (f"b{batch % 3}", batch)], NUMBERS).coalesce(1), root, batch)
        most = max(most, folders(root))
    assert most <= 7 + 7 + 2 and folders(root) <= 8
    got = {r.k: r.n for r in summed(state.read_batches(spark, root, NUMBERS)).collect()}
    assert got == {"all": 70, **{f"b{i}": sum(range(i, 70, 3)) for i in range(3)}}


def test_a_stopped_merge_neither_loses_nor_doubles(spark, scratch, monkeypatch):
    root = f"{scratch}/state"
    for batch in range(8):
        state.write_batch(spark.createDataFrame([("all", 1)], NUMBERS).coalesce(1), root, batch)

    def total():
        return [r.n for r in summed(state.read_batches(spark, root, NUMBERS)).collect()]

    def stopped(df, folder):
        df.write.parquet(folder)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(state, "_write", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            state.merge_batches(spark, root, NUMBERS, 8, summed)
    assert total() == [8]
    # folders of an earlier run stay, but don't count any more
    monkeypatch.setattr(state, "_WRITTEN_HERE", set())
    state.merge_batches(spark, root, NUMBERS, 8, summed)
    assert folders(root) == 9 and total() == [8]
    state.write_batch(spark.createDataFrame([("all", 1)], NUMBERS), root, 8)
    assert state.write_batch(spark.createDataFrame([("all", 5)], NUMBERS), root, 8) and total() == [9]


def test_status_changes_do_not_depend_on_the_batches(spark, odd_dir, scratch):
    sales = read_input(spark, odd_dir, "sales_transactions")
    sales.repartition(12).write.parquet(f"{scratch}/in")  # in no order, so late rows too
    for _ in range(2):
        stream = spark.readStream.schema(schemas.RAW_SALES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        statuses.update_status_log(spark, stream, f"{scratch}/state", f"{scratch}/ck")
        sales.limit(50).write.mode("append").parquet(f"{scratch}/in")  # repeated rows
    got = statuses.current_status_changes(spark, f"{scratch}/state")
    assert folders(f"{scratch}/state") < 12
    assert got.count() > 0 and same_multiset(rows(got), duck(odd_dir).execute(expected_changes.STATUS_CHANGES).fetchall())
