"""Recommending products by what other customers bought together with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_global_position
from tessera.session import output_dir, write_table


def _chunks(items: pd.Series, n: int, cells: int = 1 << 23) -> Iterator[tuple[int, np.ndarray]]:
    """0/1 matrices (customer x product) of at most about ``cells`` cells, with the place of their first row."""
    step = max(1, cells // n)
    for start in range(0, len(items), step):
        part = items.iloc[start:start + step]
        bought = np.zeros((len(part), n), np.float64)
        bought[np.repeat(np.arange(len(part)), part.str.len()), np.concatenate(part.to_numpy())] = 1
        yield start, bought


def recommend(bought: DataFrame, k: int = 10, width: int = 512, customers: int = 100_000) -> DataFrame:
    """``customer, rank, product, score``: the ``k`` best products each customer has not bought.

    ``bought`` holds the distinct pairs ``customer, product``.  Two products
    are alike by the number of customers who bought both, divided by the root
    of the product of their own numbers.  A score is the sum over what the
    customer bought, to nine decimals; equal scores go by product name, and
    products scoring 0 are left out.

    Both steps are matrix products over blocks of ``width`` products and
    slices of about ``customers`` customers, so a customer with the whole
    catalogue costs one matrix row, not all pairs of products.  A task holds
    one block: catalogue size times ``width`` numbers.
    """
    spark = bought.sparkSession
    bought = write_table(bought, output_dir(spark, "bought"))
    products = write_table(with_global_position(bought.select("product").distinct(), [F.col("product")])
                           .select("product", (F.col("position") - 1).cast("int").alias("id")), output_dir(spark, "products"))
    n = products.count()
    baskets = write_table(bought.join(products, "product").groupBy("customer").agg(F.collect_list("id").alias("items")),
                          output_dir(spark, "baskets"))
    slices = baskets.count() // customers + 1
    blocks = F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0) // width))).alias("block")
    dealt = baskets.select("customer", "items", F.pmod(F.xxhash64("customer"), F.lit(slices)).alias("slice"), blocks)

    # Two products have the same count in either order, so only the block of the later one counts them.
    def together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * width
        both = sum(matrix[:, :first + width].T @ matrix[:, first:first + width] for _, matrix in _chunks(rows["items"], n))
        p, q = np.nonzero(np.triu(both, -first))
        return pd.DataFrame({"p": p, "q": q + first, "n": both[p, q].astype(np.int64)})

    counts = write_table(dealt.groupBy("block", "slice").applyInPandas(together, "p int, q int, n long")
                         .groupBy("p", "q").agg(F.sum("n").cast("int").alias("n")), output_dir(spark, "bought_together"))
    pairs = counts.where("p < q")
    place = [F.floor(F.col("q") / width).cast("int").alias("block"), (F.col("q") % width).alias("place")]
    # The blocks of both products need their count.  Every block needs each product's own number, in an extra place.
    needed = (pairs.union(pairs.select("q", "p", "n")).select("p", "n", *place)
              .unionByName(counts.where("p = q").select("p", "n", blocks, F.lit(width).alias("place")))
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))))

    def best(key: tuple, rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * width
        both = np.zeros((n, width + 1))
        both[counts["p"], counts["place"]] = counts["n"]
        alike, buyers = both[:, :min(width, n - first)], both[:, width]
        for p in np.flatnonzero(buyers):
            alike[p] /= np.sqrt(buyers[p] * np.maximum(buyers[first:first + width], 1))
        # A slice can lack customers; the empty frame then gives the columns their types.
        found = [pd.DataFrame({"customer": pd.Series(dtype=object), "id": pd.Series(dtype="int64"),
                               "score": pd.Series(dtype="float64")})]
        for start, matrix in _chunks(rows["items"], n):
            scores = np.round(matrix @ alike, 9)
            scores[matrix[:, first:first + width] > 0] = 0
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]      # equal scores stay in order of names
            score = np.take_along_axis(scores, top, axis=1)
            row, place = np.nonzero(score > 0)
            found.append(pd.DataFrame({"customer": rows["customer"].to_numpy()[start + row],
                                       "id": top[row, place] + first, "score": score[row, place]}))
        return pd.concat(found)

    candidates = (dealt.groupBy("block", "slice").cogroup(needed.groupBy("block", "slice"))
                  .applyInPandas(best, "customer string, id int, score double"))
    rank = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("score"), "id"))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= k).join(products, "id")
            .select("customer", "rank", "product", "score"))
