"""What became of every row of the raw sales log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import tie_break_order

#: In the order in which they are tried.
OUTCOMES = ("no_transaction_id", "cancelled", "no_status", "bad_quantity", "bad_total", "older_version", "no_customer_or_product", "loaded")


def _rejected() -> Column:
    """Why the staging filter drops a row, or NULL."""
    return (F.when(F.col("transaction_id").isNull(), OUTCOMES[0]).when(F.col("status") == "Cancelled", OUTCOMES[1]).when(F.col("status").isNull(), OUTCOMES[2])
            .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), OUTCOMES[3]).when(F.coalesce(F.col("total_amount") <= 0, F.lit(True)), OUTCOMES[4]))


def raw_outcomes(raw: DataFrame) -> DataFrame:
    """The different rows of the raw log with their ``outcome`` and ``copies``, how many equal rows have it.

    Exact repeats are counted before anything is compared, so a sale that was
    replayed very often is one row.  Of the repeats of a loaded row one is loaded
    and the others are older versions.
    """
    columns = schemas.column_names(schemas.RAW_SALES)
    counted = raw.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("outcome", _rejected())
    # rejected rows take no part in the choice of the newest version
    newest = tie_break_order(raw, [F.col("created_at").desc_nulls_last()], ["transaction_id", "created_at"])
    rank = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*newest))
    known = F.when(F.col("customer_id").isNull() | F.col("product_id").isNull(), OUTCOMES[6]).otherwise(OUTCOMES[7])
    ranked = counted.where("outcome IS NULL").withColumn("_rank", rank)
    first = F.struct(known.alias("outcome"), F.lit(1).cast("bigint").alias("copies"))
    older = F.struct(F.lit(OUTCOMES[5]).alias("outcome"), (F.col("copies") - (F.col("_rank") == 1).cast("bigint")).alias("copies"))
    judged = ranked.select(*columns, F.inline(F.when(F.col("_rank") == 1, F.array(first, older)).otherwise(F.array(older)))).where("copies > 0")
    return judged.unionByName(counted.where("outcome IS NOT NULL").select(*columns, "outcome", "copies"))


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Every row that was not loaded, repeats included, with its outcome."""
    repeated = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return outcomes.where(F.col("outcome") != OUTCOMES[-1]).withColumn("_copy", repeated).select(*schemas.column_names(schemas.SALES_QUARANTINE))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """``outcome, row_count, total_amount`` for all eight outcomes."""
    amount = F.sum(F.col("total_amount") * F.col("copies").cast("decimal(19,0)"))
    totals = outcomes.groupBy("outcome").agg(F.sum("copies").alias("n"), amount.alias("amount"))
    names = outcomes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    return names.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"), F.coalesce("amount", F.lit(0)).cast(schemas.REPORT_SUM).alias("total_amount"))
