"""Behavioural segments, return risk, churn and demand forecasts with Spark MLlib.

Features are built with DataFrame aggregates and joins and written once to
the shared folder; models are MLlib estimators, which fit with distributed
passes over those materialised features. Models that
predict the future are trained on a time split: labels come only from
events after a cutoff that features never see, and the fitted model then
scores the latest state.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.joins import skew_join
from emporium.operators.reports import live_lines
from emporium.schema import COUNTED_RETURN_STATUSES
from emporium.session import shared_dir, stored
from emporium.sources.tables import Tables

DAY = 86400


def moment(value) -> Column:
    """A zone-free timestamp literal; built from text so no session or system time zone shifts it."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _days_between(start, end):
    return F.timestamp_diff("SECOND", start, end) / F.lit(float(DAY))


def materialise(df: DataFrame) -> DataFrame:
    """Write features once to the shared folder; fitting passes over them many times."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_order_time(db: Tables):
    return db.raw("shop_orders").agg(F.max("order_datetime")).first()[0]


def customer_features(db: Tables, as_of, since=None) -> DataFrame:
    """Per customer with a live order before `as_of`: frequency, spend, recency, promotion share, return rate."""
    orders = db.live_orders("order_id", "customer_id", "order_datetime", "order_total").where(
        F.col("customer_id").isNotNull() & (F.col("order_datetime") < moment(as_of))
    )
    if since is not None:
        orders = orders.where(F.col("order_datetime") >= moment(since))
    promoted = db.applied_promotions("order_id").distinct().withColumn("_p", F.lit(1))
    returns = (
        db["return_requests"]
        .where(F.col("return_request_date") < moment(as_of))
        .groupBy("customer_id")
        .agg(F.count("*").alias("returns"))
    )
    per_customer = (
        orders.join(promoted, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("frequency"),
            F.sum("order_total").cast("double").alias("spend"),
            F.max("order_datetime").alias("last_order"),
            F.count("_p").alias("promo_orders"),
        )
        .join(returns, "customer_id", "left")
    )
    return per_customer.select(
        "customer_id",
        F.col("frequency").cast("double").alias("frequency"),
        "spend",
        _days_between(F.col("last_order"), moment(as_of)).alias("recency_days"),
        (F.col("promo_orders") / F.col("frequency")).alias("promo_share"),
        (F.coalesce(F.col("returns"), F.lit(0)) / F.col("frequency")).alias("return_rate"),
    )


FEATURES = ["frequency", "spend", "recency_days", "promo_share", "return_rate"]


def kmeans_customer_segments(db: Tables, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster customers with live orders into k behavioural segments on scaled features."""
    features = materialise(
        customer_features(db, latest_order_time(db) + timedelta(seconds=1))
        .withColumn("log_spend", F.log1p("spend"))
        .withColumn("log_frequency", F.log1p("frequency"))
    )
    inputs = ["log_frequency", "log_spend", "recency_days", "promo_share", "return_rate"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="segment", k=k, seed=seed, maxIter=20, tol=1e-4),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), *FEATURES
    )


def _line_examples(db: Tables) -> DataFrame:
    """One row per distinct line with order, product and promotion features and its return label."""
    counted = db["return_requests"].where(F.col("return_status").isin(*COUNTED_RETURN_STATUSES)).select("return_id")
    returned = (
        db.distinct("return_items", "return_id", "order_item_id", by="order_item_id")
        .join(counted, "return_id", "left_semi")
        .select("order_item_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    orders = db.orders("order_id", "order_status", "order_datetime", "order_subtotal", "shipping_fee", "store_id")
    promos = db.applied_promotions("order_id", "discount_amount_applied").groupBy("order_id").agg(
        F.sum("discount_amount_applied").alias("discount")
    )
    sizes = db.lines("order_id", "order_item_id").groupBy("order_id").agg(F.count("*").alias("order_lines"))
    products = db["products"].select("product_id", "category_id", "unit_price")
    lines = db.lines("order_item_id", "order_id", "product_id", "quantity", "unit_price_at_purchase", "line_total")
    per_order = lines.join(orders, "order_id").join(promos, "order_id", "left").join(sizes, "order_id")
    with_products = skew_join(per_order, products, "product_id", "left", hot=db.hot_keys("order_items", "product_id"))
    return (
        with_products.join(returned, "order_item_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "order_datetime",
            F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
            F.col("order_status"),
            F.coalesce(F.col("category_id").cast("string"), F.lit("none")).alias("category"),
            F.col("quantity").cast("double").alias("quantity"),
            F.col("line_total").cast("double").alias("line_total"),
            F.try_divide("unit_price_at_purchase", "unit_price").cast("double").alias("price_ratio"),
            (F.coalesce(F.col("discount"), F.lit(0)) / F.greatest(F.col("order_subtotal"), F.lit(0.01))).cast("double").alias(
                "discount_share"
            ),
            F.col("shipping_fee").cast("double").alias("shipping_fee"),
            F.col("order_lines").cast("double").alias("order_lines"),
        )
        .fillna({"price_ratio": 1.0})
    )


def _classifier(numeric: list[str], categorical: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical])
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in categorical], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001, tol=1e-5)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


LINE_NUMERIC = ["quantity", "line_total", "price_ratio", "discount_share", "shipping_fee", "order_lines"]
LINE_CATEGORICAL = ["order_status", "category"]


def return_risk_split(db: Tables, label_window_days: int = 60):
    """Lines old enough for their returns to be known (training) and the newer lines to score."""
    # Stored once for training and scoring.
    examples = stored(_line_examples(db), "line-examples")
    cutoff = F.timestamp_add("DAY", F.lit(-label_window_days), moment(latest_order_time(db)))
    return examples.where(F.col("order_datetime") < cutoff), examples.where(F.col("order_datetime") >= cutoff)


def return_risk_model(db: Tables, label_window_days: int = 60) -> DataFrame:
    """Chance that each new order line is named by a counted return, from a model fitted on older lines."""
    train, new = return_risk_split(db, label_window_days)
    model = _classifier(LINE_NUMERIC, LINE_CATEGORICAL).fit(train)
    return model.transform(new).select(
        "order_item_id", "order_id", vector_to_array("probability")[1].alias("return_probability")
    )


def account_features(db: Tables, as_of) -> DataFrame:
    """`customer_features` for every account, those without an order included, and the days since signup.

    An account without a live order has zero orders and spend; its recency counts from signup.
    """
    tenure = F.greatest(F.datediff(moment(as_of), F.col("signup_date")), F.lit(0)).cast("double")
    accounts = db["customers"].groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    return (
        accounts.join(customer_features(db, as_of), "customer_id", "left")
        .withColumn("tenure_days", F.coalesce(tenure, F.lit(0.0)))
        .withColumn("recency_days", F.coalesce("recency_days", "tenure_days"))
        .fillna(0.0, ["frequency", "spend", "promo_share", "return_rate"])
        .drop("signup_date")
    )


def churn_examples(db: Tables, snapshot, horizon_days: int = 90) -> DataFrame:
    """Customer features as of `snapshot`, labelled 1 when no live order follows within the horizon."""
    features = account_features(db, snapshot)
    end = F.timestamp_add("DAY", F.lit(horizon_days), moment(snapshot))
    active = (
        db.live_orders("customer_id", "order_datetime")
        .where((F.col("order_datetime") >= moment(snapshot)) & (F.col("order_datetime") < end))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return features.join(active, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    )


def customer_churn_model(db: Tables, horizon_days: int = 90) -> DataFrame:
    """Chance that each customer places no live order in the next `horizon_days`, for every account."""
    latest = latest_order_time(db)
    snapshot = db.spark.range(1).select(F.timestamp_add("DAY", F.lit(-horizon_days), moment(latest))).first()[0]
    train = materialise(churn_examples(db, snapshot, horizon_days))
    assembler = VectorAssembler(inputCols=[*FEATURES, "tenure_days"], outputCol="raw")
    pipeline = Pipeline(
        stages=[
            assembler,
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001, tol=1e-5),
        ]
    )
    model = pipeline.fit(train)
    now = account_features(db, latest + timedelta(seconds=1))
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def category_demand_forecast(db: Tables, weeks_ahead: int = 8) -> DataFrame:
    """Weekly units per category for the next weeks, from a least-squares trend over the whole history.

    Weeks are numbered 1..W over all complete weeks of the data. The week of
    the last order is still open, so it is no evidence and is forecast first.
    The trend is fitted in closed form from per-category sums of units and
    week-weighted units, so weeks without sales count as zero without building
    a calendar of every category and week. Lines are summed by product before
    they meet the products, so a product on many lines is a few rows there.
    """
    week = F.date_trunc("week", F.col("order_datetime")).cast("date")
    by_product = live_lines(db).groupBy("product_id", week.alias("week_start")).agg(F.sum("quantity").alias("units"))
    weekly = materialise(
        by_product.join(db["products"].select("product_id", "category_id"), "product_id")
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id", "week_start")
        .agg(F.sum("units").cast("double").alias("units"))
    )
    first_week, open_week = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    if first_week == open_week:
        raise ValueError("a trend needs orders from at least two weeks")
    last_week = open_week - timedelta(days=7)
    w = float((open_week - first_week).days // 7)
    t = (F.datediff(F.col("week_start"), F.lit(first_week)) / 7 + 1).cast("double")
    closed = F.when(F.col("week_start") < F.lit(open_week), F.col("units")).otherwise(0.0)
    sums = weekly.groupBy("category_id").agg(F.sum(closed).alias("sy"), F.sum(t * closed).alias("sty"))
    st = w * (w + 1) / 2
    stt = w * (w + 1) * (2 * w + 1) / 6
    slope = (F.lit(w) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(max(w * stt - st * st, 1.0))
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(w)
    horizon = F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead)))
    return (
        sums.select("category_id", slope.alias("slope"), intercept.alias("intercept"))
        .withColumn("h", horizon)
        .select(
            "category_id",
            F.date_add(F.lit(last_week), F.col("h") * 7).alias("week_start"),
            F.col("h").cast("int").alias("weeks_ahead"),
            F.greatest(F.col("intercept") + F.col("slope") * (F.lit(w) + F.col("h")), F.lit(0.0)).alias(
                "forecast_units"
            ),
        )
    )


HISTORY_START = datetime(2024, 1, 1)
VALUE_FEATURES = ["run_rate", "order_rate", "order_value", "recency_days", "promo_share", "return_rate"]


def spend_within(db: Tables, since: datetime, until: datetime) -> DataFrame:
    """`customer_id`, number and summed value of live orders from `since` until before `until`."""
    orders = db.live_orders("order_id", "customer_id", "order_datetime", "order_total").where(
        F.col("customer_id").isNotNull() & (F.col("order_datetime") >= moment(since)) & (F.col("order_datetime") < moment(until))
    )
    return orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("order_total").cast("decimal(38,2)").alias("spent"))


def value_features(db: Tables, as_of: datetime, days: int) -> DataFrame:
    """What is known of each customer at `as_of`, as rates for a period of `days` so that histories of any length compare."""
    scale = days / (as_of - HISTORY_START).days
    known = customer_features(db, as_of)
    return known.select(
        "customer_id", (F.col("spend") * scale).alias("run_rate"), (F.col("frequency") * scale).alias("order_rate"), (F.col("spend") / F.col("frequency")).alias("order_value"),
        "recency_days", "promo_share", "return_rate",
    )


def customer_value_forecast(db: Tables, cutoff: datetime = datetime(2025, 7, 1), days: int = 180) -> DataFrame:
    """What each customer will spend in the `days` after `cutoff`, beside what they did spend.

    A linear regression learns from the period before: from what was known
    `days` before the cutoff to what customers spent until then. Nothing from
    the cutoff on enters a forecast.
    """
    period = timedelta(days=days)
    before = cutoff - period
    past = spend_within(db, datetime(1, 1, 1), cutoff).join(db["customers"].select("customer_id"), "customer_id", "left_semi")
    later = spend_within(db, cutoff, cutoff + period).select("customer_id", F.col("spent").alias("actual_spend"))
    examples = value_features(db, before, days).join(spend_within(db, before, cutoff), "customer_id", "left").withColumn("label", F.coalesce(F.col("spent").cast("double"), F.lit(0.0)))
    examples = materialise(examples)
    now = value_features(db, cutoff, days)
    if examples.isEmpty():
        scored = now.withColumn("prediction", F.col("run_rate"))
    else:
        regression = LinearRegression(featuresCol="features", regParam=1.0, elasticNetParam=0.0)
        scored = Pipeline(stages=[VectorAssembler(inputCols=VALUE_FEATURES, outputCol="features"), regression]).fit(examples).transform(now)
    run_rate = F.col("spent").cast("double") * (days / (cutoff - HISTORY_START).days)
    return past.join(scored.select("customer_id", "prediction"), "customer_id", "left").join(later, "customer_id", "left").select(
        "customer_id", F.col("orders").alias("past_orders"), F.col("spent").alias("past_spend"), run_rate.alias("run_rate_spend"),
        F.coalesce("actual_spend", F.lit(0).cast("decimal(38,2)")).alias("actual_spend"), F.greatest(F.coalesce("prediction", run_rate), F.lit(0.0)).alias("predicted_spend"),
    )
