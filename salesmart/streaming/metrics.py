"""Dashboard metrics maintained continuously from the raw sales stream.

``raw_kpis`` keeps exact distinct counts across micro-batches by storing the
ids seen so far as tables and adding only unseen ones (an anti-join per
batch), plus one row of batch totals per micro-batch id.

``daily_summary`` keeps the newest valid version of every transaction and, per
day and customer, the changes each micro-batch made: a retraction of the old
version plus an insertion of the new one.  Late rows and newer versions therefore
correct the summary as they arrive.  A batch writes only its own changes, to
folders of its own, so a stop at any point loses and doubles nothing; folders of
earlier batches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.money import half_up_mean
from salesmart.operators.clean import filter_valid_sales, tie_break_order
from salesmart.operators.dashboard import COMPLETED
from salesmart.operators.merge import possible_matches
from salesmart.streaming.state import batch_done, mark_batch, merge_batches, read_batches, read_or_empty, write_batch

_ID_SCHEMA = T.StructType([T.StructField("id", T.StringType())])
_TOTALS_SCHEMA = schemas.schema_of("batch_id BIGINT, n BIGINT, completed_revenue DECIMAL(20,2)")


def run_available(stream: DataFrame, fn, checkpoint: str) -> None:
    """Give ``fn`` every micro-batch that has arrived since the checkpoint, then stop."""
    q = (
        stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


# -- raw KPIs ---------------------------------------------------------------------------

def update_raw_kpis(spark: SparkSession, stream: DataFrame, state: str, checkpoint: str) -> None:
    """Fold every available micro-batch of raw sales into the KPI state below ``state``."""
    state = state.rstrip("/")

    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, f"{state}/_done", batch_id):
            return
        batch = batch.persist()
        totals = batch.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("status") == F.lit(COMPLETED), F.col("total_amount"))), F.lit(0))
            .cast(schemas.REPORT_SUM).alias("completed_revenue"),
        ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n", "completed_revenue")
        totals.write.mode("overwrite").parquet(f"{state}/totals/batch={batch_id}")
        for name, col in (("customers", "customer_id"), ("products", "product_id")):
            seen = read_or_empty(spark, f"{state}/{name}", _ID_SCHEMA)
            new = batch.select(F.col(col).alias("id")).filter(F.col("id").isNotNull()).distinct()
            _unseen(new, seen).write.mode("append").parquet(f"{state}/{name}")
        batch.unpersist()
        mark_batch(spark, f"{state}/_done", batch_id)

    run_available(stream, fold, checkpoint)


def _unseen(ids: DataFrame, seen: DataFrame) -> DataFrame:
    """Ids not seen before; sorted on the executors, as a broadcast would collect all seen ids anew for every batch."""
    return ids.join(seen.hint("merge"), "id", "left_anti")


def current_raw_kpis(spark: SparkSession, state: str) -> DataFrame:
    """The KPI row from the state: totals over batches and the sizes of the id sets."""
    state = state.rstrip("/")
    totals = read_or_empty(spark, f"{state}/totals", _TOTALS_SCHEMA).dropDuplicates(["batch_id"]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("completed_revenue"), F.lit(0)).cast(schemas.REPORT_SUM).alias("completed_revenue"),
    )
    customers = read_or_empty(spark, f"{state}/customers", _ID_SCHEMA).agg(
        F.countDistinct("id").alias("unique_customers"))
    products = read_or_empty(spark, f"{state}/products", _ID_SCHEMA).agg(
        F.countDistinct("id").alias("unique_products"))
    # Three one-row aggregates side by side.
    key = F.lit(1).alias("_k")
    return (
        totals.select(key, "*").join(customers.select(key, "*"), "_k")
        .join(products.select(key, "*"), "_k").drop("_k")
    )


# -- daily summary ----------------------------------------------------------------------

VERSION_COLUMNS = schemas.column_names(schemas.RAW_SALES)
_CHANGES = schemas.schema_of(
    "summary_date DATE, customer_id STRING, n BIGINT, revenue DECIMAL(20,2), quantity BIGINT"
)


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    """Signed per-row contribution of versions that count in the summary."""
    counted = df.filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    s = F.lit(sign)
    return counted.select(
        F.to_date("transaction_date").alias("summary_date"),
        "customer_id",
        s.cast("bigint").alias("n"),
        (F.col("total_amount") * s).alias("revenue"),
        (F.col("quantity").cast("bigint") * s).alias("quantity"),
    )


def _last_stored(versions: DataFrame) -> DataFrame:
    """The version of each transaction that the latest batch stored."""
    return versions.groupBy("transaction_id").agg(F.max_by(F.struct(*VERSION_COLUMNS), "batch").alias("v")).select("v.*")


def update_daily_summary(spark: SparkSession, stream: DataFrame, state: str, checkpoint: str) -> None:
    """Fold every available micro-batch of raw sales into the daily-summary state."""
    versions, changes = f"{state.rstrip('/')}/versions", f"{state.rstrip('/')}/changes"

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_batches(spark, versions, schemas.RAW_SALES, batch_id, _last_stored)
        merge_batches(spark, changes, _CHANGES, batch_id, lambda df: _summed(df, "summary_date", "customer_id"))
        new = filter_valid_sales(batch.filter(F.col("transaction_id").isNotNull())).select(*VERSION_COLUMNS)
        # What this batch itself stored before a stop is not part of the old state.
        stored = read_batches(spark, versions, schemas.RAW_SALES, before=batch_id)
        # Few of them have a newer version in this batch; only these are shuffled, however many are stored.
        old = _last_stored(possible_matches(stored, new, "transaction_id")).persist()
        both = old.withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1)))
        order = tie_break_order(old, [F.col("created_at").desc_nulls_last()],
                                ["transaction_id", "created_at"]) + [F.col("_src").asc()]
        ranked = both.withColumn("_rn", F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order)))
        newest = write_batch(ranked.filter("_rn = 1 AND _src = 1").select(*VERSION_COLUMNS), versions, batch_id)

        added = spark.read.schema(schemas.RAW_SALES).parquet(newest)
        replaced = old.join(added.select("transaction_id"), "transaction_id")  # one row each; unlike a semi-join it can broadcast the old ones
        change = _contribution(replaced, -1).unionByName(_contribution(added, 1))
        write_batch(_summed(change, "summary_date", "customer_id"), changes, batch_id)
        old.unpersist()

    run_available(stream, fold, checkpoint)


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("revenue").cast(schemas.REPORT_SUM).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def current_daily_summary(spark: SparkSession, state: str) -> DataFrame:
    """The daily summary from the state: totals per day and distinct customers per day."""
    changes = read_batches(spark, f"{state.rstrip('/')}/changes", _CHANGES)
    days = _summed(changes, "summary_date", "customer_id").groupBy("summary_date").agg(
        F.sum("n").alias("total_transactions"), F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("total_quantity"), F.count_if(F.col("n") > 0).alias("unique_customers"),
    ).filter(F.col("total_transactions") != 0)
    return days.select(
        "summary_date",
        "total_transactions",
        F.col("revenue").cast(schemas.MONEY_SUM).alias("total_revenue"),
        "total_quantity",
        half_up_mean(F.col("revenue").cast(schemas.REPORT_SUM), F.col("total_transactions")).alias("avg_transaction_value"),
        "unique_customers",
    )
