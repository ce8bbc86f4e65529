"""Models over the stores, trained and scored with Spark ML (distributed)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import line_revenue
from shopstream.plans.sales import completed
from shopstream.sources.stores import computed_once


def customer_features(customers: DataFrame, purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Recency (days before the latest sale), frequency, monetary value and views per customer."""
    bought = (completed(purchases).groupBy("customer_id")
              .agg(F.max("date_time").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                   F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("monetary")))
    latest = completed(purchases).agg(F.max("date_time")).scalar()
    viewed = views.groupBy("customer_id").agg(F.count(F.lit(1)).alias("views"))
    no_sale_days = F.lit(3650.0)
    return (customers.select("customer_id").join(bought, "customer_id", "left")
            .join(viewed, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.datediff(latest, F.col("_last")).cast("double"), no_sale_days)
                    .alias("recency"),
                    F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
                    F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
                    F.coalesce("views", F.lit(0)).cast("double").alias("views")))


FEATURES = ["recency", "frequency", "monetary", "views"]


def customer_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over standardised behaviour features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed)])
    model = pipeline.fit(features)
    return model.transform(features).select("customer_id", *FEATURES,
                                            F.col("segment").cast("int"))


CATEGORICAL = ["category", "payment_method", "country", "gender"]
NUMERIC = ["price", "quantity", "age"]


def purchase_features(purchases: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with product, price, payment, country and customer features."""
    people = customers.select(F.col("customer_id").alias("_cid"), "age", "gender")
    ratings = products.select(F.col("product_id").alias("_pid"),
                              F.col("rating").alias("product_rating"))
    return (purchases.join(people, F.col("customer_id") == F.col("_cid"), "left")
            .join(ratings, F.col("product_id") == F.col("_pid"), "left")
            .select("transaction_id", "customer_id", "product_id", "status",
                    *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
                    F.coalesce(F.col("product_rating").cast("double"), F.lit(0.0))
                    .alias("product_rating")))


def cancellation_model(features: DataFrame):
    """Fit a logistic model of cancellation on settled (completed or canceled) purchases."""
    settled = (features.where(F.col("status").isin("completed", "canceled"))
               .withColumn("label", (F.col("status") == "canceled").cast("double")))
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"_{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_{c}_oh" for c in CATEGORICAL] + NUMERIC
                                + ["product_rating"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(settled)


def score_cancellation(model, features: DataFrame) -> DataFrame:
    """Probability of cancellation for each purchase in ``features``."""
    scored = model.transform(features)
    return scored.select("transaction_id", "customer_id", "product_id", "status",
                         vector_to_array("probability")[1].alias("p_cancel"))


def open_purchase_scores(features: DataFrame) -> DataFrame:
    """Train on settled purchases, score the open (pending) ones."""
    model = cancellation_model(features)
    return score_cancellation(model, features.where(F.col("status") == "pending"))


def daily_units(purchases: DataFrame) -> DataFrame:
    """Completed units per category and day (a missing category counts as 'unknown')."""
    category = F.coalesce(F.col("category"), F.lit("unknown")).alias("category")
    return (completed(purchases).groupBy(category, F.to_date("date_time").alias("day"))
            .agg(F.sum("quantity").cast("double").alias("units")))


def demand_forecast(purchases: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Completed units per category for the next ``horizon_days`` days.

    Per category a linear trend over the daily history (days without sales
    count 0) is scaled by a day-of-week factor. Both are aggregates, so the
    fit is one distributed pass per category, never a collected series.
    """
    daily = computed_once(daily_units(purchases), "daily_units")
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    cats = daily.select("category").distinct()
    series = (cats.select("category", F.explode(F.sequence(lo, hi)).alias("day"))
              .join(daily, ["category", "day"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0.0)))
              .withColumn("t", F.unix_date("day").cast("double"))
              .withColumn("dow", F.dayofweek("day")))
    trend = series.groupBy("category").agg(
        F.regr_slope("units", "t").alias("slope"),
        F.regr_intercept("units", "t").alias("intercept"),
        F.avg("units").alias("_mean"))
    weekly = (series.groupBy("category", "dow").agg(F.avg("units").alias("_dow_mean"))
              .join(trend.select("category", "_mean"), "category")
              .withColumn("factor", F.when(F.col("_mean") > 0, F.col("_dow_mean") / F.col("_mean"))
                          .otherwise(F.lit(1.0)))
              .select("category", "dow", "factor"))
    ahead = (cats.select("category", F.explode(F.sequence(F.date_add(hi, 1),
                                                          F.date_add(hi, horizon_days)))
                         .alias("day"))
             .withColumn("t", F.unix_date("day").cast("double"))
             .withColumn("dow", F.dayofweek("day")))
    level = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("_mean"))
    return (ahead.join(trend, "category").join(weekly, ["category", "dow"], "left")
            .withColumn("forecast_units",
                        F.greatest(F.lit(0.0), level * F.coalesce("factor", F.lit(1.0))))
            .select("category", "day", "forecast_units"))
