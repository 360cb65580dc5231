"""Price ranges for listings, from the prices of comparable listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.sequence import running_total
from kiln.plans.listings import listings

#: What comparable listings share; the first n of these columns at level n.
SHARED = ["item_condition_id", "category_name", "brand_name"]
POINTS = {"low": 0.25, "median": 0.5, "high": 0.75}


def _group(level: int) -> Column:
    """One text per group of a level; a missing value is a value of its own."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in SHARED[:level]]))


def group_prices(priced: DataFrame) -> DataFrame:
    """Per group of every level its number of prices, ``n``, and three neighbouring prices around each point.

    They are enough to leave any one price out again. Equal prices are counted
    first, so a group with most of the listings is no heavier than its distinct prices.
    """
    counts = priced.groupBy(*SHARED, "price").agg(F.count(F.lit(1)).alias("k"))
    counts = counts.select(F.explode(F.array(*[_group(level) for level in (1, 2, 3)])).alias("grp"), "price", "k").groupBy(
        "grp", "price").agg(F.sum("k").alias("k"))
    sizes = counts.groupBy("grp").agg(F.sum("k").alias("n"))
    below = running_total(counts, ["grp"], ["price"], "price", ["k"]).join(sizes, "grp")

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("cum_k") <= place) & (place < F.col("cum_k") + F.col("k")), F.col("price")))

    first = {name: F.greatest(F.floor((F.col("n") - 2) * p), F.lit(0)) for name, p in POINTS.items()}
    return below.groupBy("grp").agg(F.first("n").alias("n"), *[F.array(*[at(place + i) for i in range(3)]).alias(name)
                                                               for name, place in first.items()])


def price_ranges(df: DataFrame, least: int = 10) -> DataFrame:
    """The quartiles of comparable prices for each row of ``df``, leaving out the row's own price.

    Comparables share condition, category and brand; if fewer than ``least``
    do, condition and category; if still fewer, the condition alone. Prices
    below 1 are no comparables. Each row counts as a listing, repeated or not.
    """
    stats = group_prices(df.where("price >= 1"))
    # Coarser groups are looked up once per finest group, not once per listing.
    ranges = df.select(*SHARED).distinct().select(*[_group(level).alias(f"g{level}") for level in (1, 2, 3)])
    for level in (1, 2, 3):
        ranges = ranges.join(stats.select(F.col("grp").alias(f"g{level}"), F.struct("n", *POINTS).alias(f"s{level}")), f"g{level}", "left")
    rows = df.select("train_id", "price", F.coalesce(F.col("price") >= 1, F.lit(False)).alias("own"), _group(3).alias("g3")).join(ranges, "g3")
    others = lambda level: F.coalesce(F.col(f"s{level}.n"), F.lit(0)) - F.col("own").cast("int")
    rows = rows.withColumn("level", F.when(others(3) >= least, 3).when(others(2) >= least, 2).otherwise(1)).withColumns({
        "comparables": F.when(F.col("level") == 3, others(3)).when(F.col("level") == 2, others(2)).otherwise(others(1)),
        "s": F.when(F.col("level") == 3, F.col("s3")).when(F.col("level") == 2, F.col("s2")).otherwise(F.col("s1"))})

    def point(name: str) -> Column:
        place = (F.col("comparables") - 1) * POINTS[name]
        first = F.greatest(F.floor((F.col("s.n") - 2) * POINTS[name]), F.lit(0))

        def price(i: int) -> Column:
            offset = (F.floor(place) + i - first).cast("int")
            found = F.get(f"s.{name}", offset)
            return F.when(F.col("own") & (found >= F.col("price")), F.get(f"s.{name}", offset + 1)).otherwise(found)

        share = place - F.floor(place)
        value = F.when(share == 0, price(0)).otherwise(price(0) + share * (price(1) - price(0)))
        return F.when(F.col("comparables") > 0, value).alias(name)

    return rows.select("train_id", "level", "comparables", *map(point, POINTS))


def comparable_prices(spark, root):
    """A price range for every listing, from what comparable listings cost."""
    return price_ranges(listings(spark, root, ["train_id", "price", *SHARED]))


COMPARABLE_PRICES_SQL = """
WITH l AS MATERIALIZED (
  SELECT row_number() OVER () AS rn, train_id, item_condition_id AS c, category_name AS g, brand_name AS b, price FROM listings
), pairs AS (
  SELECT a.rn, a.train_id, o.price, a.g IS NOT DISTINCT FROM o.g AS two,
         a.g IS NOT DISTINCT FROM o.g AND a.b IS NOT DISTINCT FROM o.b AS three
  FROM l a LEFT JOIN l o ON a.c IS NOT DISTINCT FROM o.c AND a.rn <> o.rn AND o.price >= 1
), levels AS (
  SELECT rn, CASE WHEN count(price) FILTER (WHERE three) >= 10 THEN 3 WHEN count(price) FILTER (WHERE two) >= 10 THEN 2 ELSE 1 END AS level
  FROM pairs GROUP BY rn
)
SELECT any_value(train_id) AS train_id, CAST(any_value(level) AS INTEGER) AS level, count(price) AS comparables,
       quantile_cont(price, 0.25) AS low, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS high
FROM (SELECT p.rn, p.train_id, l.level,
             CASE WHEN l.level = 1 OR l.level = 2 AND two OR l.level = 3 AND three THEN p.price END AS price
      FROM pairs p JOIN levels l ON p.rn = l.rn)
GROUP BY rn
"""
