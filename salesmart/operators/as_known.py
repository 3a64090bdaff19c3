"""Revenue of each sales month as it was known at later month-ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import dedup_latest, filter_valid_sales


def revenue_as_known(raw: DataFrame) -> DataFrame:
    """``sale_month, known_month, transactions, revenue, revenue_change`` from the raw log with its load times.

    What was known at the end of a month is what staging would have held then: the
    newest valid version of every sale received until that time.  There is a row for
    each month-end at which a sales month's figures differ from those of the month-end
    before.  Only the last version of a sale in each month of receipt matters, so a sale
    that is sent again and again is thinned before it is compared with its earlier
    versions.  Rows without a load time were never known and don't count.
    """
    received = filter_valid_sales(raw.where("created_at IS NOT NULL")).withColumn("known_month", F.trunc(F.to_date("created_at"), "month"))
    versions = dedup_latest(received, ["transaction_id", "known_month"], "created_at").select(
        "transaction_id", "known_month", F.trunc(F.to_date("transaction_date"), "month").alias("sale_month"), F.col("total_amount").cast(schemas.REPORT_SUM).alias("amount"))
    before = Window.partitionBy("transaction_id").orderBy("known_month")
    replaced = versions.withColumns({"old_month": F.lag("sale_month").over(before), "old_amount": F.lag("amount").over(before)})
    # a new version adds to its month and takes the old version out of the month that had it
    moves = replaced.select("known_month", F.inline(F.array(
        F.struct(F.col("sale_month"), F.lit(1).alias("n"), F.col("amount")),
        F.struct(F.col("old_month").alias("sale_month"), F.lit(-1).alias("n"), (-F.col("old_amount")).cast(schemas.REPORT_SUM).alias("amount")))))
    changes = moves.where("sale_month IS NOT NULL").groupBy("sale_month", "known_month").agg(
        F.sum("n").alias("n"), F.sum("amount").cast(schemas.REPORT_SUM).alias("revenue_change")).where("n <> 0 OR revenue_change <> 0")
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    return changes.select("sale_month", "known_month", F.sum("n").over(so_far).alias("transactions"),
                          F.sum("revenue_change").over(so_far).cast(schemas.REPORT_SUM).alias("revenue"), "revenue_change")
