"""Products whose visitors overlap most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import materialize

# The users with the most products are one bit each in a mask.
BROAD_USERS = 8


def also_viewed(clicks: DataFrame, n: int = 5, page: str = "./prod?id=", broad_users: int = BROAD_USERS) -> DataFrame:
    """(product, rank, other, shared, similarity): the ``n`` products most like each product.

    ``shared`` counts the users who viewed both, and ``similarity`` divides it by the
    users who viewed either; ties go to the smaller product.  A product is what
    follows ``page`` in a url, up to an ampersand.  Views without a url or user play no part.

    Pairs of products are counted user by user.  The few users who viewed the most
    products, such as a shared guest account, would tie nearly every product to every
    other.  They make no pairs: each product keeps a mask of them, which gives their
    share for any pair.  Among products that only such users share with a
    given one, those with the fewest visitors are the most similar, so
    ``n + 1`` of them for each possible share are enough.

    Products are numbered in their order.  Each pair is counted and scored once, by
    numbers and together with the visitors and masks of both products; names are
    looked up for the result only.
    """
    product = F.substring_index(F.substr("url", F.lit(len(page) + 1)), "&", 1)
    seen = materialize(clicks.where(F.startswith("url", F.lit(page)) & F.col("user_id").isNotNull())
                       .select("user_id", product.alias("product")).distinct(), "product-visitors")
    widest = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).orderBy(F.desc("products"), "user_id").limit(broad_users)
    place = F.row_number().over(Window.orderBy(F.desc("products"), "user_id"))
    broad = F.broadcast(materialize(widest.withColumn("place", place).select("user_id", F.expr("shiftleft(1, place - 1)").alias("bit")), "broad-users"))
    products = materialize(seen.join(broad, "user_id", "left").groupBy("product").agg(
        F.count(F.lit(1)).alias("visitors"), F.bit_or(F.coalesce("bit", F.lit(0))).alias("mask"))
        .orderBy("product").withColumn("number", F.monotonically_increasing_id()), "products")
    item = F.struct("number", "visitors", "mask")

    narrow = materialize(seen.join(broad, "user_id", "left_anti").join(products, "product").select("user_id", item.alias("a")), "narrow-visitors")
    pairs = narrow.join(narrow.withColumnRenamed("a", "b"), "user_id").where("a.number < b.number").select("a", "b", F.lit(1).alias("narrow"))

    def least_visited(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy("b.visitors", "b.number")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1).drop("place")

    # At most n + 1 rows for each of the masks, whose number the broad users bound.
    leads = materialize(least_visited(products.where("mask <> 0").select(item.alias("b")), "b.mask"), "least-visited")
    masks = leads.select("b.mask").distinct()
    common = F.bit_count(F.col("mask").bitwiseAND(F.col("b.mask")))
    near = least_visited(masks.join(F.broadcast(leads), common > 0).withColumn("common", common), "mask", "common")
    by_mask = products.select("mask", item.alias("a")).join(F.broadcast(near.select("mask", "b")), "mask").where("a.number <> b.number").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("narrow"))

    sides = [F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in "ab" for field in ("number", "visitors", "mask")]
    counted = pairs.unionByName(by_mask).select("narrow", *sides).groupBy(*(f"{side}_{field}" for side in "ab" for field in ("number", "visitors", "mask"))).agg(
        F.sum("narrow").alias("narrow"))
    scored = counted.withColumn("shared", F.col("narrow") + F.bit_count(F.col("a_mask").bitwiseAND(F.col("b_mask")))).select(
        "a_number", "b_number", "shared", (F.col("shared") / (F.col("a_visitors") + F.col("b_visitors") - F.col("shared"))).alias("similarity"))
    both = scored.select("shared", "similarity", F.inline(F.array(
        F.struct(F.col("a_number").alias("number"), F.col("b_number").alias("other_number")),
        F.struct(F.col("b_number").alias("number"), F.col("a_number").alias("other_number")))))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("similarity"), "other_number"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= n)
    names = products.select("number", "product")
    others = products.select(F.col("number").alias("other_number"), F.col("product").alias("other"))
    return best.join(names, "number").join(others, "other_number").select("product", "rank", "other", "shared", "similarity")
