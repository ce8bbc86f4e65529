"""Recommend products: which ones each customer is likely to buy next.

Purchases and views are factorised (alternating least squares for implicit feedback): each
customer and each product gets a short vector, and their product is the customer's interest.
A further entry of the vectors carries the product's popularity, whose weight is chosen on
purchases held out of the fit. Customers without a history get the average taste.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.ordering import assign_ids
from shopstream.sources.stores import computed_once, save_table

RANK = 16
LISTED = 10
# A purchase says as much about interest as this many views.
PURCHASE_WEIGHT = 5.0
# Weights of popularity to choose from; a greater one would leave little of the taste.
POPULARITY_WEIGHTS = (0.0, 0.1, 0.2, 0.4)
# One purchased pair of customer and product in this many is held out for the choice.
HELD_OUT = 10
# Products whose vectors are sent to the tasks at once: 2^17 vectors are some 10 MB.
_BLOCK = 1 << 17
# Scores computed at once in a task.
_SCORES = 1 << 22
# Scores of which first only the greatest is looked at.
_RUN = 64

_LISTED = "customer_id bigint, product_id bigint, score double"


def interest(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """``customer_id, product_id, strength``: how much a customer has dealt with a product."""
    events = (purchases.select("customer_id", "product_id", F.lit(PURCHASE_WEIGHT).alias("weight"))
              .unionByName(views.select("customer_id", "product_id", F.lit(1.0).alias("weight"))))
    return (events.where("customer_id is not null and product_id is not null")
            .groupBy("customer_id", "product_id").agg(F.log1p(F.sum("weight")).alias("strength")))


def _numbered(pairs: DataFrame, key: str) -> DataFrame:
    """Whole numbers from 0 for the distinct keys, which may exceed the fit's 32 bits."""
    return assign_ids(pairs.select(key).distinct(), f"{key}_no", [key], -1)


def factorise(pairs: DataFrame, rank: int = RANK) -> tuple[DataFrame, DataFrame]:
    """Vectors of the customers and products in ``interest`` rows."""
    customers, products = _numbered(pairs, "customer_id"), _numbered(pairs, "product_id")
    ratings = computed_once(pairs.join(customers, "customer_id").join(products, "product_id").select(
        F.col("customer_id_no").cast("int").alias("user"), F.col("product_id_no").cast("int").alias("item"),
        F.col("strength").cast("float").alias("rating")), "ratings")
    model = ALS(rank=rank, maxIter=8, regParam=0.3, alpha=3.0, implicitPrefs=True, seed=7,
                checkpointInterval=4).fit(ratings)
    return (customers.join(model.userFactors, F.col("customer_id_no") == F.col("id"))
            .select("customer_id", F.col("features").alias("vector")),
            products.join(model.itemFactors, F.col("product_id_no") == F.col("id"))
            .select("product_id", F.col("features").alias("vector")))


def _greatest(scores: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` greatest scores of each row, in no order. They lie in as many
    runs of scores, those with the greatest maxima, and only these are searched. A row has a
    multiple of ``_RUN`` scores; every so many places apart, scores belong to one run."""
    runs = scores.shape[1] // _RUN
    found = np.argpartition(-scores.reshape(len(scores), _RUN, runs).max(axis=1), most - 1, axis=1)[:, :most]
    places = (found[:, :, None] + np.arange(_RUN) * runs).reshape(len(scores), -1)
    top = np.argpartition(-np.take_along_axis(scores, places, axis=1), most - 1, axis=1)[:, :most]
    return np.take_along_axis(places, top, axis=1)


def _best_of(items: pa.Table, listed: int):
    """For each customer, the best of some products that they have not bought."""
    ids = items["product_id"].to_numpy()
    vectors = np.stack(items["vector"].to_numpy(zero_copy_only=False)).astype(np.float32)
    most = min(listed, len(ids))
    room = _RUN * max(-(-len(ids) // _RUN), most) - len(ids)  # places without a product
    vectors, names = np.pad(vectors, ((0, room), (0, 0))), np.pad(ids, (0, room), mode="edge")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(_SCORES // len(names), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                wanted = np.stack(rows.column("vector").to_numpy(zero_copy_only=False))
                scores = wanted.astype(np.float32) @ vectors.T
                scores[:, len(ids):] = -np.inf
                bought = rows.column("bought")
                owner = np.repeat(np.arange(rows.num_rows), np.diff(bought.offsets.to_numpy()))
                owned = bought.flatten().to_numpy(zero_copy_only=False)
                place = np.minimum(np.searchsorted(ids, owned), len(ids) - 1)
                here = ids[place] == owned
                scores[owner[here], place[here]] = -np.inf
                top = _greatest(scores, most)
                found = np.take_along_axis(scores, top, axis=1)
                keep = np.isfinite(found).ravel()
                customers = np.repeat(rows.column("customer_id").to_numpy(), most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(customers[keep]), pa.array(names[top].ravel()[keep]),
                     pa.array(found.ravel()[keep].astype(np.float64))],
                    ["customer_id", "product_id", "score"])
    return work


def best_products(customers: DataFrame, products: DataFrame, listed: int = LISTED) -> DataFrame:
    """``customer_id, rank, product_id, score``: the products with the greatest scores.

    ``customers`` have a ``vector`` and an array of products already ``bought``, which
    are left out. Products come in blocks of bounded size; each gives its best ones
    per customer, and the best of those are listed.
    """
    numbered = computed_once(assign_ids(products, "no", ["product_id"], -1)
                             .withColumn("block", F.floor(F.col("no") / _BLOCK)), "product_vectors")
    blocks = numbered.agg(F.max("block")).first()[0]
    found = None
    for block in range(0 if blocks is None else blocks + 1):
        items = (numbered.where(F.col("block") == block).select("product_id", "vector")
                 .orderBy("product_id").toArrow())
        best = customers.select("customer_id", "vector", "bought") \
            .mapInArrow(_best_of(items, listed), _LISTED)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = customers.sparkSession.createDataFrame([], _LISTED)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .select("customer_id", "rank", "product_id", "score"))


class Recommender:
    """Vectors of all customers and products to choose from, fitted on some history."""

    def __init__(self, customers: DataFrame, products: DataFrame, purchases: DataFrame,
                 views: DataFrame):
        pairs = computed_once(interest(purchases, views), "interest")
        tastes, items = factorise(pairs)
        mean = tastes.agg(F.array(*(F.coalesce(F.avg(F.col("vector")[i]), F.lit(0.0)).cast("float")
                                    for i in range(RANK))).alias("vector")).first()["vector"]
        average = F.array(*(F.lit(float(x)).cast("float") for x in mean))
        nothing = F.array_repeat(F.lit(0.0).cast("float"), RANK)
        popular = pairs.groupBy("product_id").agg(F.log1p(F.sum("strength")).cast("float").alias("popular"))
        bought = (purchases.where("status = 'completed'").groupBy("customer_id")
                  .agg(F.collect_set("product_id").alias("bought")))
        self.customers = computed_once(
            customers.join(tastes, "customer_id", "left").join(bought, "customer_id", "left")
            .select("customer_id", F.coalesce("vector", average).alias("taste"),
                    F.coalesce("bought", F.array().cast("array<bigint>")).alias("bought")), "tastes")
        self.products = computed_once(
            products.join(items, "product_id", "left").join(popular, "product_id", "left")
            .select("product_id", F.concat(F.coalesce("vector", nothing), F.array(
                F.coalesce("popular", F.lit(0.0).cast("float")))).alias("vector")), "products")

    def recommend(self, popularity: float, taste: float = 1.0) -> DataFrame:
        """The best products per customer, with these weights of popularity and taste."""
        vector = F.concat(F.transform("taste", lambda x: (x * taste).cast("float")),
                          F.array(F.lit(popularity).cast("float")))
        return best_products(self.customers.withColumn("vector", vector), self.products)


def hits(listed: DataFrame, bought: DataFrame) -> int:
    """How many of the ``bought`` pairs of customer and product are listed."""
    return listed.join(bought, ["customer_id", "product_id"], "left_semi").count()


def evaluate(customers: DataFrame, products: DataFrame, purchases: DataFrame,
             views: DataFrame) -> DataFrame:
    """Hold some purchases out, learn from the rest, and count how many held-out ones each
    weight of popularity lists; ``plain_popularity`` is the count for popularity alone. Only
    customers with held-out purchases can add to a count, so only theirs are listed."""
    held_out = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(HELD_OUT)) == 0
    tested = computed_once(purchases.where(held_out & (F.col("status") == "completed"))
                           .select("customer_id", "product_id").distinct()
                           .join(customers, "customer_id", "left_semi"), "held_out")
    fitted = Recommender(tested.select("customer_id").distinct(), products, purchases.where(~held_out), views)
    plain, n = hits(fitted.recommend(1.0, taste=0.0), tested), tested.count()
    rows = [(weight, hits(fitted.recommend(weight), tested), plain, n) for weight in POPULARITY_WEIGHTS]
    return customers.sparkSession.createDataFrame(
        rows, "popularity double, found bigint, plain_popularity bigint, held_out bigint")


def recommend_products(customers: DataFrame, products: DataFrame, purchases: DataFrame,
                       views: DataFrame, folder: str) -> DataFrame:
    """Ten products per customer, from a model of the whole history. The evaluation is
    written beside them in ``folder``."""
    judged = save_table(evaluate(customers, products, purchases, views), f"{folder}/evaluation")
    weight = judged.orderBy(F.desc("found"), "popularity").first()["popularity"]
    fitted = Recommender(customers, products, purchases, views)
    return save_table(fitted.recommend(weight), f"{folder}/recommendations")
