"""Seeded generators of sales, customer and product feeds, for load and scale tests.

Rows are built from ``spark.range(n)``: every value is a hash of (seed, row
id, field), so the same seed and n give the same rows however Spark
partitions the work.  Sale statuses follow a low-discrepancy (golden-ratio)
sequence over the row ids, so their shares match the profile closely even
for small n.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import as_date, as_datetime, date_literal, ts_literal

# Value sets of the three sales profiles.
DAILY_CATEGORIES = ["Electronics", "Clothing", "Books", "Home & Garden", "Sports", "Toys"]
CAPACITY_CATEGORIES = ["Electronics", "Clothing", "Food", "Books", "Home & Garden"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Bank Transfer"]
ALL_PAYMENT_METHODS = PAYMENT_METHODS + ["Cash"]
# Status shares of the daily profile: Completed 80%, Pending 15%, Cancelled 5%.
STATUS_SHARES = [("Completed", Decimal("0.80")), ("Pending", Decimal("0.95")), ("Cancelled", Decimal("1"))]
MODEL_SUFFIXES = ["Aurora", "Breeze", "Cedar", "Delta", "Ember"]

# Invented words for generated product names, customer names and places.
ADJECTIVES = ["bright", "compact", "classic", "urban", "silent", "smart", "rapid", "solid", "prime", "vivid"]
NOUNS = ["Lantern", "Cardigan", "Almanac", "Trellis", "Kayak", "Marionette", "Teapot", "Satchel", "Barometer", "Yo-yo"]
SYLLABLES = ["la", "mo", "ri", "ta", "ne", "so", "vi", "ca", "du", "pe", "zo", "ge"]
CITIES = ["Porto Verde", "Vila Nova", "Campo Alto", "Rio Claro", "Serra Azul", "Lagoa Funda"]
STATES = ["Norte", "Sul", "Leste", "Oeste", "Centro"]

# Invented product words that suit one category each.
CATEGORY_NOUNS = {
    "Electronics": ["Metronome", "Dictaphone", "Amplifier", "Oscilloscope", "Doorbell"],
    "Clothing": ["Cardigan", "Poncho", "Waistcoat", "Beret", "Kimono"],
    "Books": ["Almanac", "Anthology", "Lexicon", "Novella", "Songbook"],
    "Home & Garden": ["Trellis", "Teapot", "Birdbath", "Wheelbarrow", "Doormat"],
    "Sports": ["Kayak", "Shuttlecock", "Javelin", "Snorkel", "Crampon"],
    "Toys": ["Marionette", "Yo-yo", "Kaleidoscope", "Hobbyhorse", "Pinwheel"],
}

GOLDEN = Decimal("0.618033988749894848")
MICROS_PER_SECOND = 1_000_000


def _h(seed: int, field: str, *cols: Column) -> Column:
    """A non-negative 63-bit hash of (seed, field, cols)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *cols) % F.lit(1 << 62))


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _between(h: Column, lo: int, hi: int) -> Column:
    """An integer in lo..hi inclusive."""
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def _uuid(seed: int, row: Column) -> Column:
    """A version-4 UUID string from the md5 of (seed, row)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )


def _hex8(seed: int, row: Column) -> Column:
    """8 upper-case hex digits, distinct for distinct rows below 2**32 (an odd multiplier mod 2**32)."""
    mixed = F.pmod(row.cast("decimal(20,0)") * F.lit(2654435761) + F.lit(seed), F.lit(1 << 32))
    return F.lpad(F.upper(F.hex(mixed.cast("bigint"))), 8, "0")


def _golden_fraction(row: Column, seed: int) -> Column:
    offset = Decimal(seed % 1000) / Decimal(1000)
    x = row.cast("decimal(20,0)") * F.lit(GOLDEN) + F.lit(offset)
    return F.pmod(x, F.lit(Decimal(1)))


@dataclass(frozen=True)
class Profile:
    id_form: str  # uuid | fake | test
    quantity: tuple[int, int]
    price_cents: tuple[int, int]
    categories: tuple[str, ...]
    payments: tuple[str, ...]
    with_status: bool
    model_names: bool


PROFILES = {
    "daily": Profile("uuid", (1, 10), (1000, 50000), tuple(DAILY_CATEGORIES), tuple(PAYMENT_METHODS), True, False),
    "interactive": Profile("fake", (1, 5), (1000, 50000), tuple(DAILY_CATEGORIES[:3]), tuple(ALL_PAYMENT_METHODS[:3]),
                           False, True),
    "capacity": Profile("test", (1, 10), (1000, 100000), tuple(CAPACITY_CATEGORIES), tuple(ALL_PAYMENT_METHODS),
                        False, False),
}


def generate_sales(
    spark: SparkSession,
    n: int,
    seed: int,
    start: dt.datetime | str,
    end: dt.datetime | str,
    profile: str = "daily",
    categories: list[str] | None = None,
    payment_methods: list[str] | None = None,
    batch: int = 0,
) -> DataFrame:
    """n sales in feed column order, dated in [start, end)."""
    p = PROFILES[profile]
    cats = list(categories or p.categories)
    pays = list(payment_methods or p.payments)
    start_dt, end_dt = as_datetime(start), as_datetime(end)
    span = int((end_dt - start_dt).total_seconds() * MICROS_PER_SECOND)
    row = F.col("id")
    if p.id_form == "uuid":
        tid = _uuid(seed, row)
    elif p.id_form == "fake":
        tid = F.concat(F.lit("FAKE_"), _hex8(seed, row))
    else:
        tid = F.concat(F.lit(f"TEST_{batch}_"), _hex8(seed, row))
    qty = _between(_h(seed, "quantity", row), *p.quantity).cast("int")
    price = (_between(_h(seed, "price", row), *p.price_cents).cast("decimal(12,0)") / 100).cast(schemas.MONEY)
    category = _pick(cats, _h(seed, "category", row))
    if p.model_names:
        name = F.concat_ws(" ", _pick(NOUNS, _h(seed, "noun", row)), _pick(MODEL_SUFFIXES, _h(seed, "model", row)))
    else:
        name = F.concat_ws(" ", _pick(ADJECTIVES, _h(seed, "adj", row)), _pick(NOUNS, _h(seed, "noun", row)),
                           _pick(MODEL_SUFFIXES, _h(seed, "model", row)))
    if p.with_status:
        u = _golden_fraction(row, seed)
        status = F.when(u < F.lit(STATUS_SHARES[0][1]), STATUS_SHARES[0][0]).when(
            u < F.lit(STATUS_SHARES[1][1]), STATUS_SHARES[1][0]).otherwise(STATUS_SHARES[2][0])
    elif profile == "interactive":
        status = F.lit("Completed")
    else:
        status = F.lit(None).cast("string")
    offset_us = F.pmod(_h(seed, "date", row), F.lit(max(span, 1)))
    when = ts_literal(start_dt) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (offset_us.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    )
    return spark.range(n).select(
        tid.alias("transaction_id"),
        when.cast("timestamp_ntz").alias("transaction_date"),
        F.concat(F.lit("CUST_"), _between(_h(seed, "customer", row), 1000, 9999).cast("string")).alias("customer_id"),
        F.concat(F.lit("PROD_"), _between(_h(seed, "product", row), 100, 999).cast("string")).alias("product_id"),
        name.alias("product_name"),
        category.alias("category"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        _pick(pays, _h(seed, "payment", row)).alias("payment_method"),
        status.alias("status"),
        (qty.cast("decimal(10,0)") * price).cast(schemas.MONEY).alias("total_amount"),
    )


def generate_form_sales(spark: SparkSession, n: int, seed: int, start: dt.datetime | str, end: dt.datetime | str, now: dt.datetime | str) -> DataFrame:
    """n completed sales as raw rows loaded at ``now``, with product names that suit their category."""
    sales = generate_sales(spark, n, seed, start, end, "interactive", list(CATEGORY_NOUNS), ALL_PAYMENT_METHODS)
    row = F.col("transaction_id")
    noun = F.coalesce(*(F.when(F.col("category") == c, _pick(nouns, _h(seed, "noun", row))) for c, nouns in CATEGORY_NOUNS.items()))
    named = sales.withColumns({"product_name": F.concat_ws(" ", noun, _pick(MODEL_SUFFIXES, _h(seed, "model", row))), "created_at": ts_literal(as_datetime(now))})
    return named.select(*schemas.column_names(schemas.RAW_SALES))


def _word(seed: int, field: str, row: Column, syllables: int) -> Column:
    parts = [_pick(SYLLABLES, _h(seed, f"{field}{i}", row)) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date | str) -> DataFrame:
    """n customer feed records; ids repeat across rows as a customer system resends them."""
    row = F.col("id")
    first, last = _word(seed, "first", row, 2), _word(seed, "last", row, 3)
    d = as_date(as_of)
    lower = F.add_months(date_literal(d), -24)
    days = F.datediff(date_literal(d), lower)
    digits = F.lpad(F.pmod(_h(seed, "phone", row), F.lit(10**9)).cast("string"), 9, "0")
    return spark.range(n).select(
        F.concat(F.lit("CUST_"), _between(_h(seed, "customer", row), 1000, 9999).cast("string")).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.lower(F.concat(first, F.lit("."), last, F.pmod(_h(seed, "mail", row), F.lit(1000)).cast("string"),
                         F.lit("@example.com"))).alias("email"),
        F.concat(F.lit("+55 "), F.substring(digits, 1, 2), F.lit(" 9"), F.substring(digits, 3, 4), F.lit("-"),
                 F.substring(digits, 7, 3), F.lit("0")).alias("phone"),
        _pick(CITIES, _h(seed, "city", row)).alias("city"),
        _pick(STATES, _h(seed, "state", row)).alias("state"),
        F.lit("Brazil").alias("country"),
        F.date_sub(date_literal(d), F.pmod(_h(seed, "registered", row), days + 1).cast("int")).alias("registration_date"),
    )


def generate_products(product_ids: DataFrame, seed: int) -> DataFrame:
    """One catalogue row per distinct non-NULL ``product_id``; values hash (seed, id) only."""
    pid = F.col("product_id")
    ids = product_ids.select(pid).filter(pid.isNotNull()).distinct()
    return ids.select(
        pid,
        F.concat(F.lit("Product "), pid).alias("name"),
        _pick(CAPACITY_CATEGORIES, _h(seed, "category", pid)).alias("category"),
        (_between(_h(seed, "price", pid), 1000, 100000).cast("decimal(12,0)") / 100).cast(schemas.MONEY).alias("price"),
        _between(_h(seed, "stock", pid), 0, 1000).cast("int").alias("stock"),
        F.concat(F.lit("Supplier "), _between(_h(seed, "supplier", pid), 1, 50).cast("string")).alias("supplier"),
    )
