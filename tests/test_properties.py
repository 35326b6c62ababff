"""Laws that hold whatever the data: allocation adds up, quotients round exactly."""

import os
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from emporium.functions.money import exact_quotient
from emporium.operators import reports
from emporium.sources.tables import Tables
from tests.conftest import data_root


def test_allocated_discounts_add_up_to_each_orders_discount(spark):
    db = Tables(spark, os.path.join(data_root(), "sf0.01"))
    per_order = (
        reports.allocate_discounts(db)
        .where(F.col("allocated_discount").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("allocated_discount").alias("allocated"),
            F.first("order_discount").alias("discount"),
            F.count("*").alias("rows"),
        )
    )
    worst = per_order.select(
        F.max(F.abs(F.col("allocated") - F.col("discount")) - F.col("rows") * F.lit(0.00001)).alias("excess")
    ).first()[0]
    assert worst is None or worst <= 0


def _exact(n: Fraction, places: int) -> Decimal:
    scaled = n * 10**places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    value = Decimal(whole if scaled >= 0 else -whole).scaleb(-places)
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_exact_quotient_matches_rational_rounding(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(400):
        # Made-up money amounts in pennies, with ties and signs mixed in.
        num = rng.choice([rng.randint(-10**12, 10**12), rng.randint(-999, 999), 5 * rng.randint(-10**6, 10**6)])
        den = rng.choice([rng.randint(1, 10**9), rng.randint(-500, 500) or 1, 8, 16, 400])
        cases.append((Decimal(num).scaleb(-2), Decimal(den).scaleb(-2)))
    df = spark.createDataFrame(cases, "n decimal(18,2), d decimal(18,2)")
    got = df.select("n", "d", exact_quotient("n", "d", factor=100).alias("pct"), exact_quotient("n", "d", places=6).alias("q6"))
    for row in got.collect():
        ratio = Fraction(row.n) / Fraction(row.d)
        assert row.pct == _exact(ratio * 100, 2), (row.n, row.d, row.pct)
        assert row.q6 == _exact(ratio, 6), (row.n, row.d, row.q6)
