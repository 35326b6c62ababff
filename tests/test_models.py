"""Models: held-out accuracy for the classifiers, coverage of the segments, the trend against numpy."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium.operators import models
from emporium.plans import queries
from emporium.sources.tables import Tables
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def db(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.1"))


def _held_out_auc(pipeline, examples):
    split = F.pmod(F.xxhash64("key"), F.lit(5)) == 0
    fitted = pipeline.fit(examples.where(~split))
    scored = fitted.transform(examples.where(split))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def test_return_risk_beats_chance_on_held_out_orders(db):
    train, new = models.return_risk_split(db)
    examples = train.withColumn("key", F.col("order_id"))
    auc = _held_out_auc(models._classifier(models.LINE_NUMERIC, models.LINE_CATEGORICAL), examples)
    assert auc > 0.65
    scored = models.return_risk_model(db)
    assert scored.count() == new.count()
    bounds = scored.agg(F.min("return_probability"), F.max("return_probability")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 1


def test_churn_beats_chance_on_held_out_customers(db):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    snapshot = models.latest_order_time(db) - timedelta(days=90)
    examples = models.churn_examples(db, snapshot).withColumn("key", F.col("customer_id"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*models.FEATURES, "tenure_days"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label"),
        ]
    )
    assert _held_out_auc(pipeline, examples) > 0.55
    result = models.customer_churn_model(db)
    assert result.count() == db["customers"].select("customer_id").distinct().count()


def test_segments_cover_every_ordering_customer(db):
    segments = models.kmeans_customer_segments(db)
    rows = segments.select("customer_id", "segment").collect()
    expected = (
        db.live_orders("customer_id").where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    )
    assert len(rows) == expected == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    again = {r.customer_id: r.segment for r in models.kmeans_customer_segments(db).collect()}
    assert again == {r.customer_id: r.segment for r in rows}


def test_forecast_matches_least_squares(db):
    got = models.category_demand_forecast(db).collect()
    week = F.date_trunc("week", F.col("order_datetime")).cast("date")
    weekly = (
        models.live_lines(db)
        .join(db["products"].select("product_id", "category_id"), "product_id")
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id", week.alias("w"))
        .agg(F.sum("quantity").alias("u"))
        .collect()
    )
    # The last week is still open.
    first, open_week = min(r.w for r in weekly), max(r.w for r in weekly)
    weeks = [first + timedelta(days=7 * i) for i in range((open_week - first).days // 7)]
    series = {}
    for r in weekly:
        series.setdefault(r.category_id, {})[r.w] = r.u
    t = np.arange(1, len(weeks) + 1, dtype=float)
    for r in got:
        y = np.array([series.get(r.category_id, {}).get(w, 0) for w in weeks], dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        assert r.forecast_units == pytest.approx(max(0.0, intercept + slope * (len(weeks) + r.weeks_ahead)), abs=1e-6)
    assert len(got) == 8 * len({r.category_id for r in got})


@pytest.mark.parametrize("folder,least", [("sf0.1", 10_000), ("odd", 100)])
def test_value_forecast_beats_run_rate_and_any_single_amount(spark, folder, least):
    path = os.path.join(data_root(), folder)
    rows = queries.customer_value_forecast(spark, path).toPandas()
    orders = duck(path).execute(
        "SELECT customer_id, count(*) FILTER (t < TIMESTAMP '2025-07-01') AS n, sum(order_total) FILTER (t < TIMESTAMP '2025-07-01') AS past, "
        "coalesce(sum(order_total) FILTER (t >= TIMESTAMP '2025-07-01' AND t < TIMESTAMP '2025-12-28'), 0) AS later "
        "FROM (SELECT DISTINCT order_id, customer_id, order_datetime AS t, order_total FROM shop_orders WHERE order_status <> 'cancelled') "
        "WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY 1 HAVING n > 0"
    ).fetchall()
    got = rows[["customer_id", "past_orders", "past_spend", "actual_spend"]].itertuples(index=False, name=None)
    assert sorted(got) == sorted(orders) and len(orders) >= least
    assert rows.predicted_spend.min() >= 0
    actual = rows.actual_spend.astype(float)
    error = ((rows.predicted_spend - actual) ** 2).sum()
    assert error < ((rows.run_rate_spend - actual) ** 2).sum()
    if len(rows) >= 10_000:
        assert error < ((actual.mean() - actual) ** 2).sum()
