import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from salesmart.functions import calendar_columns, half_up_mean, half_up_percent, strip_ws, title_case


def test_strip_and_title_case(spark):
    df = spark.createDataFrame(
        [(" t-shirt pro ",), ("o'neil 3rd novel",), ("\t SMART TABLET ",), ("LAPTOP max",), (None,), ("",),
         ("ação rápida",), ("x2y",)],
        "s string",
    )
    got = [r[0] for r in df.select(title_case(strip_ws("s"))).collect()]
    assert got == ["T-Shirt Pro", "O'Neil 3Rd Novel", "Smart Tablet", "Laptop Max", None, "", "Ação Rápida", "X2Y"]
    # Python's str.title agrees on these inputs.
    for raw, out in zip([" t-shirt pro ", "o'neil 3rd novel", "LAPTOP max", "x2y"], [got[0], got[1], got[3], got[7]]):
        assert raw.strip().title() == out


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("t-shirt pro",), ("o'neil 3rd",), ("ßeta",), ("aİb",), ("ǰab",)], "s string")
    once = df.select(title_case("s").alias("s"))
    twice = once.select(title_case("s").alias("s"))
    assert once.collect() == twice.collect()


def test_title_case_of_every_character(spark):
    characters = [chr(k) for k in range(1, 0x20000) if not 0xD800 <= k < 0xE000]
    df = spark.createDataFrame(pd.DataFrame({"c": characters})).select("c", F.concat(F.lit("a"), "c", F.lit(" "), "c", F.lit("b")).alias("s"))
    once = df.select("c", "s", title_case("s").alias("once")).withColumn("twice", title_case("once"))
    assert once.where("once != twice").collect() == []
    others = once.where(~F.col("c").rlike(r"\p{L}"))
    assert others.count() > 10_000
    assert others.where(F.col("once") != F.concat(F.lit("A"), "c", F.lit(" "), "c", F.lit("B"))).collect() == []


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 3, 10),), (dt.date(2024, 5, 1),)], "d date")
    r = {row["full_date"]: row for row in df.select(*calendar_columns("d")).collect()}
    dec30 = r[dt.date(2024, 12, 30)]
    assert (dec30.date_key, dec30.year, dec30.week, dec30.quarter) == (20241230, 2024, 1, 4)
    sunday = r[dt.date(2024, 3, 10)]
    assert sunday.day_of_week == 0 and sunday.is_weekend and sunday.day_name == "Sunday   "
    may = r[dt.date(2024, 5, 1)]
    assert may.month_name == "May      " and may.day_name == "Wednesday" and not may.is_weekend


def test_half_up_mean_rounds_the_exact_quotient(spark):
    df = spark.createDataFrame(
        [(Decimal("20.01"), 2), (Decimal("15.30"), 2), (Decimal("30.01"), 2), (Decimal("0.00"), 0),
         (Decimal("200099999.99"), 20000000)],
        "s decimal(20,2), n bigint",
    )
    got = [r[0] for r in df.select(half_up_mean(F.col("s"), F.col("n"))).collect()]
    # 200099999.99 / 20000000 = 10.0049999995: a rounded avg would give 10.01.
    assert got == [Decimal("10.01"), Decimal("7.65"), Decimal("15.01"), None, Decimal("10.00")]


def test_half_up_percent(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 5)], "p bigint, w bigint")
    got = [r[0] for r in df.select(half_up_percent(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("0.00")]


def test_title_case_of_plain_texts_is_that_of_others(spark):
    texts = [f"{a}{b}{c}" for a in ("aB", "3", "", " ") for b in map(chr, range(128)) for c in ("xY", "7z", " qR-s")]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(title_case("s").alias("plain"), title_case(F.concat("s", F.lit(" é"))).alias("other"))
    assert [r.plain + " É" for r in df.collect()] == [r.other for r in df.collect()]
    plan = df.select("plain")._jdf.queryExecution().optimizedPlan().toString()
    assert "initcap" in plan
