"""Jobs on customers: segments by ordering habits, and items to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.columns import clean_text
from sparkmine.operators.cluster import cluster_profile, kmeans
from sparkmine.operators.prepare import standardize
from sparkmine.plans.baskets import basket_rules
from sparkmine.session import broadcast_if_small, scratch_path, written
from sparkmine.sources.tables import read_table

HABITS = {"orders": "orders_level", "mean_price": "price_level", "days_since": "days_level"}


def ordering_habits(orders: DataFrame) -> DataFrame:
    """``o_custkey, orders, mean_price, days_since`` from orders whose customer, price and date are known.

    ``days_since`` runs from the customer's last order to the newest of all.
    """
    price = F.col("o_totalprice").cast("double")
    kept = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & price.isNotNull() & ~F.isnan(price))
    seconds = F.unix_micros(F.col("o_orderdate").cast("timestamp")) / 1e6
    habits = kept.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"), F.avg(price).alias("mean_price"), F.max(seconds).alias("last"))
    habits = written(habits, "ordering-habits")
    newest = habits.agg(F.max("last")).first()[0]
    return habits.select("o_custkey", "orders", "mean_price", ((F.lit(newest) - F.col("last")) / 86_400).cast("double").alias("days_since"))


def customer_segments(spark: SparkSession, folder: str, store: str | None = None, k: int = 3) -> DataFrame:
    """Customers in ``k`` segments by how often, for how much and how recently they order, and what marks each segment.

    A segment is high or low in a habit if its mean lies more than half a
    standard deviation from that of all customers, else moderate.  The segments'
    sizes, means and deviations are written as ``store``, by default a new
    folder beside the checkpoints.
    """
    store, scaled = store or scratch_path(spark, "customer-segments"), [f"z_{c}" for c in HABITS]
    habits = written(standardize(ordering_habits(read_table(spark, folder, "orders")), list(HABITS), prefix="z_"), "scaled-habits")
    if habits.isEmpty():
        return habits.select("o_custkey", *HABITS, F.lit(0).alias("segment"), *(F.lit("").alias(level) for level in HABITS.values()))
    customers = kmeans(habits, "o_custkey", scaled, k=k).assign(habits, cluster="segment")
    cluster_profile(customers, "segment", list(HABITS)).write.parquet(store)
    level = lambda c: F.when(F.avg(c) > 0.5, "high").when(F.avg(c) < -0.5, "low").otherwise("moderate")
    levels = customers.groupBy("segment").agg(*(level(f"z_{c}").alias(name) for c, name in HABITS.items()))
    # one row for each of the k segments
    return customers.join(F.broadcast(levels), "segment").select("o_custkey", *HABITS, "segment", *HABITS.values())


def offers(bought: DataFrame, rules: DataFrame) -> DataFrame:
    """``shopper_id, item, confidence, because``: items that rules with one consequent suggest to a shopper who lacks them.

    ``bought`` holds distinct (shopper_id, item).  A rule applies if the shopper
    has all items of its antecedent.  Of several rules for an item the most
    confident gives the reason (ties: fewest items, then the first in order).
    """
    single = rules.filter(F.size("consequent") == 1).select("antecedent", F.col("consequent")[0].alias("offer"), "confidence")
    single = written(single.withColumn("rule", F.xxhash64("antecedent", "offer")), "offer-rules")
    needs = broadcast_if_small(single.select("rule", F.size("antecedent").alias("needed"), F.explode("antecedent").alias("item")))
    complete = bought.join(needs, "item").groupBy("shopper_id", "rule", "needed").count().filter("count = needed")
    applying = complete.select("shopper_id", "rule").join(broadcast_if_small(single), "rule")
    first = F.struct(-F.col("confidence"), F.size("antecedent"), "antecedent")
    best = applying.groupBy("shopper_id", F.col("offer").alias("item")).agg(F.max("confidence").alias("confidence"), F.min_by("antecedent", first).alias("because"))
    return best.join(bought, ["shopper_id", "item"], "left_anti")


def basket_offers(spark: SparkSession, folder: str) -> DataFrame:
    """What to offer each shopper next, by the rules found in all baskets."""
    bought = read_table(spark, folder, "baskets").select("shopper_id", clean_text("item").alias("item")).dropna().distinct()
    return offers(written(bought, "bought-items"), basket_rules(spark, folder))
