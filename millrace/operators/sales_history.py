"""How sales develop: returning customers, products bought together, revenue as once reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.latest import delivery_date, latest_per_key
from millrace.operators.ordering import with_global_position
from millrace.operators.transactions import MONEY
from millrace.session import cut_lineage

# Each part of a basket pairs this many products with those after them, so that work is spread about as its bytes are.
BLOCK = 100


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def customer_cohorts(current: DataFrame) -> DataFrame:
    """``cohort, months_since, customers, active, total`` by the month of a customer's first transaction.

    Transactions are summed per customer and month first, so a customer has at
    most one row per month when their first month is looked up.
    """
    monthly = current.groupBy("cust_id", _month(F.col("txn_date")).alias("month")).agg(F.sum("amount").alias("total"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("cust_id")))
    since = F.months_between("month", "cohort").cast("int")
    cells = placed.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("total").cast(MONEY).alias("total")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cells.select("cohort", "months_since", size.alias("customers"), "active", "total")


def products_bought_together(current: DataFrame) -> DataFrame:
    """``product_a, product_b, customers, lift`` for products with a common customer.

    A basket is no larger than the product range, however much its customers
    buy. Most baskets move as they are; one of over ``BLOCK`` products has a
    further row for the rest from every ``BLOCK``-th product on, so that many
    tasks share its pairs. Each row pairs its first ``BLOCK`` products with
    those after them. Equal rows of several customers become one with a weight.
    """
    bought = current.select("cust_id", "product").distinct()
    baskets = bought.groupBy("cust_id").agg(F.sort_array(F.collect_list("product")).alias("basket"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("basket") - 1, F.lit(0)), F.lit(BLOCK))
    rests = baskets.select("basket", F.explode(starts).alias("start"))
    rests = rests.select("start", F.slice("basket", F.col("start") + 1, F.size("basket")).alias("rest"))
    rests = cut_lineage(rests.groupBy("rest").agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("start") == 0).alias("baskets")))
    everyone = rests.select(F.sum("baskets")).scalar()
    first = rests.select("rest", "buyers", F.posexplode(F.slice("rest", 1, BLOCK)).alias("place", "product_a"))
    buyers = first.groupBy(F.col("product_a").alias("product")).agg(F.sum("buyers").alias("n"))
    later = F.slice("rest", F.col("place") + 2, F.size("rest"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"), "buyers")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("buyers").alias("customers"))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = (F.col("customers") * everyone).cast("double") / (F.col("n_a") * F.col("n_b")).cast("double")
    return pairs.select("product_a", "product_b", "customers", lift.alias("lift"))


def revenue_as_reported(valid: DataFrame) -> DataFrame:
    """``sale_month, report_month, txn_count, total`` as known at the end of each report month.

    A version of a transaction counts from the month of its delivery until a
    month with a newer one, so it adds to the first month and is taken back in
    the second. Running sums over these few monthly changes give every report,
    without a copy of each transaction per month. Lines outside a delivery
    folder were never delivered and don't count.
    """
    delivered = delivery_date(F.col("path"))
    versions = valid.select(
        "txn_id", "txn_date", "amount", "path", "byte_offset", delivered.alias("delivered"), _month(delivered).alias("known")
    ).where(F.col("delivered").isNotNull())
    versions = latest_per_key(versions, ["txn_id", "known"], ["delivered", "path", "byte_offset"])
    versions = versions.withColumn("replaced", F.lead("known").over(Window.partitionBy("txn_id").orderBy("known")))
    changes = versions.select(
        _month(F.col("txn_date")).alias("sale_month"),
        F.explode(
            F.array(
                F.struct(F.col("known").alias("month"), F.lit(1).alias("n"), F.col("amount").alias("amount")),
                F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")),
            )
        ).alias("change"),
    ).where(F.col("change.month").isNotNull())
    changes = cut_lineage(
        changes.groupBy("sale_month", F.col("change.month").alias("report_month")).agg(
            F.sum("change.n").alias("n"), F.sum("change.amount").alias("amount")
        )
    )
    last = changes.select(F.max("report_month")).scalar()
    months = changes.groupBy("sale_month").agg(F.min("report_month").alias("first"))
    months = months.select("sale_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("report_month"))
    so_far = Window.partitionBy("sale_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(changes, ["sale_month", "report_month"], "left")
        .select(
            "sale_month",
            "report_month",
            F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("txn_count"),
            F.sum("amount").over(so_far).cast(MONEY).alias("total"),
        )
        .where("txn_count > 0")
    )


def value_segments(current: DataFrame, levels: int = 5) -> DataFrame:
    """``cust_id, last_date, txns, total, recency, frequency, value`` with scores from 1 to ``levels``.

    A score tells which share of all customers bought less recently, less often
    or for less. Customers are counted by a distributed sort, one row per
    different value is joined back, and equal customers get equal scores.
    """
    customers = cut_lineage(
        current.groupBy("cust_id").agg(
            F.max("txn_date").alias("last_date"), F.count(F.lit(1)).alias("txns"), F.sum("amount").cast(MONEY).alias("total")
        )
    )
    everyone, scored = customers.count(), customers
    for column, score in (("last_date", "recency"), ("txns", "frequency"), ("total", "value")):
        placed = with_global_position(customers.select(column, "cust_id"), [column], tie_break=["cust_id"])
        below = placed.groupBy(column).agg((F.min("place") - 1).alias("below"))
        level = (1 + F.floor(levels * F.col("below") / F.lit(max(everyone, 1)))).cast("int")
        scored = scored.join(cut_lineage(below.select(column, level.alias(score))), column)
    return scored.select("cust_id", "last_date", "txns", "total", "recency", "frequency", "value")
