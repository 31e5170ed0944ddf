"""Product recommendations: what customers with similar purchases bought.

Spark ML's alternating least squares learns a short vector for every customer
and product from who bought what. The score of a product for a customer is the
product of their vectors. Product vectors are bounded by the catalogue, so each
task holds them all and searches them for its customers; customers are never
joined with products row by row.

The search is exact but doesn't score every product for everyone. Customers
with similar vectors are taken together. How far their vectors lie apart limits
what a product can score for any of them, and products that can't reach the
scores already found are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .versions import completed

FACTORS = 16
REGULARISATION = 0.5  # lower values fit single purchases and rank products by chance
ID_PARTS = 1024
CUSTOMERS_AT_ONCE = 1024
PRODUCTS_AT_ONCE = 512
PURCHASES_PER_BLOCK = 5_000_000  # more blocks would exchange more copies of vectors
SCHEMA = "customer_id string, rank int, product_id string, score double"


def purchases(current: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) over the lines of completed current orders of known customers."""
    orders = completed(current).where("customer_id IS NOT NULL").select("order_id", "customer_id")
    return items.select("order_id", "product_id").join(orders, "order_id").select("customer_id", "product_id").distinct()


def numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """Adds dense numbers from 0 to distinct keys, ranked in ID_PARTS parts so that no task ranks them all."""
    parts = df.select(key, F.pmod(F.xxhash64(key), F.lit(ID_PARTS)).alias("_part"))
    sizes = parts.groupBy("_part").count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return parts.withColumn("_within", within).join(F.broadcast(before), "_part").select(
        key, (F.col("_before") + F.col("_within")).cast("int").alias(number))


def similar_groups(directions: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Splits rows in halves where their directions differ most, until a group has at most `size` rows."""
    if len(rows) <= size:
        yield rows
        return
    apart = directions[rows] - directions[rows].mean(0)
    along = apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1]
    order, half = rows[np.argpartition(along, len(rows) // 2)], len(rows) // 2
    yield from similar_groups(directions, order[:half], size)
    yield from similar_groups(directions, order[half:], size)


class Catalogue:
    """The products on offer, searched for those that score best for a customer."""

    def __init__(self, vectors: np.ndarray, offered: np.ndarray):
        self.offered = np.flatnonzero(offered)
        self.vectors = vectors[self.offered]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.place = np.full(len(vectors), -1)  # of each product among those being scored
        self.scored = 0  # pairs of customer and product so far

    def best(self, customers: np.ndarray, own: list[np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the `top` best products per customer, best first, without their `own`.

        Where fewer are left, the rest score minus infinity.
        """
        products = np.full((len(customers), top), -1)
        scores = np.full((len(customers), top), -np.inf, np.float32)
        lengths = np.linalg.norm(customers, axis=1, keepdims=True)
        directions = customers / np.where(lengths > 0, lengths, 1)
        for rows in similar_groups(directions, np.arange(len(customers)), CUSTOMERS_AT_ONCE):
            products[rows], scores[rows] = self._best_of_group(
                customers[rows], directions[rows], lengths[rows, 0], [own[r] for r in rows], top)
        return products, scores

    def _best_of_group(self, customers: np.ndarray, directions: np.ndarray, lengths: np.ndarray, own: list[np.ndarray],
                       top: int) -> tuple[np.ndarray, np.ndarray]:
        centre = directions.mean(0)
        radius = np.linalg.norm(directions - centre, axis=1).max() + 1e-4  # more than rounding can add
        limits = self.vectors @ centre + radius * self.lengths  # of a score for a customer vector of length 1
        owners, owned = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate(own)
        products = np.full((len(customers), top), -1)
        scores = np.full((len(customers), top), -np.inf, np.float32)

        def score(chosen: np.ndarray) -> None:
            nonlocal products, scores
            numbers = self.offered[chosen]
            found = customers @ self.vectors[chosen].T
            self.scored += found.size
            self.place[numbers] = np.arange(len(numbers))
            at = self.place[owned]
            found[owners[at >= 0], at[at >= 0]] = -np.inf
            self.place[numbers] = -1
            better = (found >= scores[:, -1:]).any(0)
            found, numbers = found[:, better], numbers[better]
            if len(numbers) > top:
                kept = np.argpartition(-found, top - 1, axis=1)[:, :top]
                found, numbers = np.take_along_axis(found, kept, 1), numbers[kept]
            else:
                numbers = np.broadcast_to(numbers, found.shape)
            products, scores = np.hstack((products, numbers)), np.hstack((scores, found))
            order = np.lexsort((products, -scores))[:, :top]
            products, scores = np.take_along_axis(products, order, 1), np.take_along_axis(scores, order, 1)

        left = np.arange(len(limits))
        if len(left) > PRODUCTS_AT_ONCE:
            first = np.argpartition(-limits, PRODUCTS_AT_ONCE)[:PRODUCTS_AT_ONCE]
            score(first)
            limits[first] = -np.inf
            reached = (scores[:, -1] / np.where(lengths > 0, lengths, 1)).min()
            left = np.flatnonzero((limits >= reached) & (limits > -np.inf))
        for at in range(0, len(left), PRODUCTS_AT_ONCE):
            score(left[at:at + PRODUCTS_AT_ONCE])
        return products, scores


def recommend_products(current: DataFrame, items: DataFrame, products: DataFrame, top: int = 10,
                       factors: int = FACTORS, seed: int = 7) -> DataFrame:
    """The `top` best products for every buyer that are active, sold before, and new to that buyer.

    `products` is the current catalogue. Returns customer_id, rank (from 1),
    product_id and score; fewer rows where fewer such products are left.
    """
    spark = current.sparkSession
    bought = stored(purchases(current, items))
    sold = stored(numbered(bought.select("product_id").distinct(), "product_id", "product"))
    active = products.where("is_active").select("product_id", F.lit(True).alias("active"))
    catalogue = sold.join(active, "product_id", "left").orderBy("product").select("product_id", "active").toArrow()
    if not catalogue.num_rows:
        return spark.createDataFrame([], SCHEMA)

    buyers = stored(numbered(bought.select("customer_id").distinct(), "customer_id", "customer"))
    pairs = stored(bought.join(F.broadcast(sold), "product_id").join(buyers, "customer_id")
                   .select("customer_id", "customer", "product", F.lit(1.0).alias("bought")))
    blocks = max(10, pairs.count() // PURCHASES_PER_BLOCK)
    model = ALS(rank=factors, implicitPrefs=True, userCol="customer", itemCol="product", ratingCol="bought",
                regParam=REGULARISATION, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks).fit(pairs)
    vectors = np.zeros((catalogue.num_rows, factors), np.float32)
    learned = model.itemFactors.toArrow()
    vectors[learned["id"].to_numpy()] = learned["features"].combine_chunks().flatten().to_numpy().reshape(-1, factors)
    shared = spark.sparkContext.broadcast((
        catalogue["product_id"].combine_chunks(), vectors, catalogue["active"].is_valid().to_numpy()))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, offered = shared.value
        search = Catalogue(vectors, offered)
        for batch in batches:
            if not batch.num_rows:
                continue
            customers = batch["features"].flatten().to_numpy().reshape(-1, factors)
            ends = np.cumsum(batch["own"].value_lengths().to_numpy())
            found, scores = search.best(customers, np.split(batch["own"].flatten().to_numpy(), ends[:-1]), top)
            row, rank = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch["customer_id"].take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                 names.take(pa.array(found[row, rank])), pa.array(scores[row, rank], pa.float64())],
                ["customer_id", "rank", "product_id", "score"])

    baskets = pairs.groupBy("customer", "customer_id").agg(F.collect_list("product").alias("own"))
    return baskets.join(model.userFactors.withColumnRenamed("id", "customer"), "customer").select(
        "customer_id", "own", "features").mapInArrow(best, SCHEMA)
