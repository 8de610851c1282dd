"""What is bought together: category rules, related products, personal offers and first purchases.

Self-checkout baskets arrive as lines.  A basket is reduced to the set of its products or
categories first, so units, repeated lines and re-sent rows never count twice.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.functions.money import cents, from_cents
from salescope.session import checkpoint_root

# A set of categories is frequent if one in so many baskets holds it.
FREQUENT_ONE_IN = 100
# Products of a basket that are paired at once; pairs of a larger basket are made by several tasks.
PAIRED_PRODUCTS = 64
ALSO_BOUGHT = 5
MIN_SHARED_BASKETS = 3
OFFERS = 10
FOLLOW_UP_DAYS = 90

BASKET_CATEGORY_RULES_SQL = """
WITH RECURSIVE held AS (SELECT DISTINCT basket_id, category FROM basket_lines JOIN products USING (product_id)
                        WHERE quantity > 0),
  sets AS (SELECT basket_id, [category] AS items FROM held
           UNION ALL
           SELECT s.basket_id, list_append(s.items, h.category) FROM sets s JOIN held h
           ON h.basket_id = s.basket_id AND h.category > s.items[len(s.items)]),
  n AS (SELECT count(DISTINCT basket_id) AS n FROM held),
  frequent AS (SELECT items, count(*) AS baskets FROM sets, n GROUP BY items, n HAVING 100 * count(*) >= n),
  rules AS (SELECT items, baskets, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
SELECT array_to_string(a.items, ' + ') AS antecedent, r.consequent, r.baskets, r.baskets / n AS support,
       r.baskets / a.baskets AS confidence, (r.baskets / a.baskets) / (c.baskets / n) AS lift
FROM rules r, n, frequent a, frequent c
WHERE a.items = list_filter(r.items, lambda x: x <> r.consequent) AND c.items = [r.consequent]
"""


def basket_category_rules(lines: DataFrame, products: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Rules from a set of categories to one more, from all frequent sets of categories.

    The sets, of any size, are found by parallel FP-growth.  A rule's ``support`` is the part of
    all baskets that hold the whole set, its ``confidence`` the part of the baskets with the
    antecedent that also hold the consequent, and its ``lift`` how many times that is the
    consequent's part of all baskets.
    """
    checkpoint_root(lines.sparkSession)
    catalogue = bounded_broadcast(products.select("product_id", "category"))
    baskets = lines.where("quantity > 0").select("basket_id", "product_id").join(catalogue, "product_id") \
        .groupBy("basket_id").agg(F.collect_set("category").alias("items")).select("items").checkpoint()
    total = baskets.count()
    # The limit is checked in whole numbers below; here it only has to let every set at the limit pass.
    found = FPGrowth(minSupport=0.999 / one_in).fit(baskets).freqItemsets if total else \
        baskets.select("items", F.lit(0).cast("long").alias("freq"))
    sets = found.where(F.col("freq") * one_in >= total) \
        .select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()
    known = sets.select(F.col("items").alias("given"), F.col("baskets").alias("given_baskets"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("own_baskets"))
    rules = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items")) \
        .withColumn("given", F.array_remove("items", F.col("consequent"))).join(known, "given").join(single, "consequent")
    confidence = F.col("baskets") / F.col("given_baskets")
    return rules.select(F.array_join("given", " + ").alias("antecedent"), "consequent", "baskets",
                        (F.col("baskets") / F.lit(total)).alias("support"), confidence.alias("confidence"),
                        (confidence / (F.col("own_baskets") / F.lit(total))).alias("lift"))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT basket_id, product_id FROM basket_lines WHERE quantity > 0 AND product_id IS NOT NULL),
  n AS (SELECT product_id, count(*) AS baskets FROM held GROUP BY product_id),
  pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_baskets
            FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id <> b.product_id
            GROUP BY ALL HAVING count(*) >= 3),
  scored AS (SELECT p.*, shared_baskets / (x.baskets + y.baskets - shared_baskets) AS similarity
             FROM pairs p JOIN n x USING (product_id) JOIN n y ON y.product_id = other_product_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS position,
       other_product_id, shared_baskets, similarity
FROM scored QUALIFY position <= 5
"""


def _pairs(left: Column, right: Column) -> Column:
    """All pairs (a, b) with a from ``left``, b from ``right`` and a <= b."""
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def shared_baskets(lines: DataFrame, paired: int = PAIRED_PRODUCTS) -> DataFrame:
    """In how many baskets two products lie together: a, b and baskets, for a <= b.

    The pair (a, a) counts the baskets that hold a.  Pairs are counted in each task before they
    are shuffled.  A basket with more than ``paired`` products is cut into blocks, and its pairs
    of blocks are dealt to all tasks.
    """
    sets = lines.where("quantity > 0 AND product_id IS NOT NULL") \
        .groupBy("basket_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))
    size = F.size("held")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / paired).cast("int")),
                         lambda i: F.slice("held", i * paired + 1, F.lit(paired)))
    tiles = F.flatten(F.transform("blocks", lambda x, i: F.transform(
        F.slice("blocks", i + 1, F.size("blocks")), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    large = sets.where(size > paired).select(blocks.alias("blocks")).select(F.explode(tiles).alias("tile")) \
        .repartition("tile")
    pairs = sets.where(size <= paired).select(_pairs(F.col("held"), F.col("held")).alias("pairs")) \
        .union(large.select(_pairs(F.col("tile.x"), F.col("tile.y"))))
    return pairs.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("baskets"))


def also_bought_products(lines: DataFrame, k: int = ALSO_BOUGHT, min_shared: int = MIN_SHARED_BASKETS,
                         paired: int = PAIRED_PRODUCTS) -> DataFrame:
    """Each product's ``k`` most similar others, by the share of baskets with either that hold both.

    Only products that share at least ``min_shared`` baskets are candidates; ties go to the
    smaller product id.
    """
    counted = shared_baskets(lines, paired)
    own = counted.where("a = b")
    shared = counted.where((F.col("a") < F.col("b")) & (F.col("baskets") >= min_shared))
    scored = shared.join(own.select("a", F.col("baskets").alias("baskets_a")), "a") \
        .join(own.select("b", F.col("baskets").alias("baskets_b")), "b") \
        .withColumn("similarity", F.col("baskets") / (F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return scored.select(F.inline(both), F.col("baskets").alias("shared_baskets"), "similarity") \
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k) \
        .select("product_id", F.col("position").cast("long").alias("position"), "other_product_id", "shared_baskets", "similarity")


CUSTOMER_PRODUCT_OFFERS_SQL = f"""
WITH listed AS ({ALSO_BOUGHT_PRODUCTS_SQL}),
  bought AS (SELECT DISTINCT customer_id, product_id FROM basket_lines
             WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL),
  offers AS (SELECT b.customer_id, l.other_product_id AS product_id,
                    CAST(round(sum(CAST(l.similarity AS DECIMAL(38, 18))), 9) AS DOUBLE) AS score
             FROM bought b JOIN listed l USING (product_id) GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position,
       product_id, score
FROM offers ANTI JOIN bought USING (customer_id, product_id)
SEMI JOIN (SELECT product_id FROM products WHERE retired_on IS NULL OR retired_on > DATE '2024-12-31') USING (product_id)
QUALIFY position <= 10
"""


def customer_product_offers(lines: DataFrame, products: DataFrame, k: int = OFFERS, day: str = "2024-12-31") -> DataFrame:
    """Up to ``k`` products for each customer that go with what they bought and that are new to them.

    An offer's score adds up its similarities to the customer's products that list it, see
    :func:`also_bought_products`.  Products that are off sale after ``day`` are not offered.
    """
    bought = lines.where("quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL") \
        .select("customer_id", "product_id").distinct()
    on_sale = products.where(F.col("retired_on").isNull() | (F.col("retired_on") > F.lit(day).cast("date")))
    listed = also_bought_products(lines).select("product_id", "other_product_id", "similarity") \
        .join(on_sale.select(F.col("product_id").alias("other_product_id")), "other_product_id", "left_semi")
    # Decimals add up to the same score in any order.
    score = F.round(F.sum(F.col("similarity").cast("decimal(28,18)")), 9).cast("double")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return bought.join(listed, "product_id").groupBy("customer_id", F.col("other_product_id").alias("product_id")) \
        .agg(score.alias("score")).join(bought, ["customer_id", "product_id"], "left_anti") \
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k) \
        .select("customer_id", F.col("position").cast("long").alias("position"), "product_id", "score")


FIRST_PURCHASE_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT basket_id, line_no, customer_id, product_id, CAST(bought_at AS DATE) AS day,
                      quantity * CAST(floor(price_per_unit * 100 + 0.5) AS BIGINT) AS cents
               FROM basket_lines WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
  firsts AS (SELECT customer_id, min(day) AS first_day FROM lines GROUP BY customer_id
             HAVING min(day) + 90 <= (SELECT max(day) FROM lines)),
  later AS (SELECT f.customer_id, count(l.day) > 0 AS returned, coalesce(sum(l.cents), 0) AS cents
            FROM firsts f LEFT JOIN lines l ON l.customer_id = f.customer_id AND l.day > first_day AND l.day <= first_day + 90
            GROUP BY f.customer_id),
  held AS (SELECT DISTINCT customer_id, product_id FROM lines JOIN firsts USING (customer_id) WHERE day = first_day)
SELECT product_id, count(*) AS new_customers, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate, CAST(sum(cents) AS DOUBLE) / 100 / count(*) AS later_spend
FROM held JOIN later USING (customer_id) GROUP BY product_id
"""


def first_purchase_products(lines: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per product of customers' first day: how many came back within ``days``, and what they spent.

    Lines are rolled up per customer and day before a customer's days are compared, so a card that
    many people use is a row per calendar day.  Customers whose follow-up reaches past the last
    day of the data are left out.
    """
    kept = lines.where("quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL")
    per_day = kept.dropDuplicates(["basket_id", "line_no"]) \
        .groupBy("customer_id", F.to_date("bought_at").alias("day")) \
        .agg(F.sum(F.col("quantity") * cents("price_per_unit")).alias("cents"), F.collect_set("product_id").alias("products"))
    first = F.min("day").over(Window.partitionBy("customer_id"))
    last_day = kept.select(F.max(F.to_date("bought_at"))).scalar()
    follow_up = (F.col("day") > F.col("first_day")) & (F.col("day") <= F.date_add("first_day", days))
    customers = per_day.withColumn("first_day", first).where(F.date_add("first_day", days) <= last_day) \
        .groupBy("customer_id").agg(
            F.max(F.when(F.col("day") == F.col("first_day"), F.col("products"))).alias("products"),
            F.max(follow_up.cast("int")).alias("returned"), F.sum(F.when(follow_up, F.col("cents")).otherwise(0)).alias("cents"))
    return customers.select(F.explode("products").alias("product_id"), "returned", "cents").groupBy("product_id").agg(
        F.count("*").alias("new_customers"), F.sum("returned").alias("returned"), F.avg("returned").alias("return_rate"),
        (from_cents(F.sum("cents")) / F.count("*")).alias("later_spend"))
