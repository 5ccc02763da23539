"""Customer and transaction records: parsing, current versions and totals.

Transactions arrive as comma-separated lines in delivery folders; a line may
be delivered again unchanged or with a corrected amount. The *current*
transaction of an id is its line from the newest delivery (ties to the
greater path, then byte offset).

Joins always aggregate the transaction side per customer first, so the join
sees one row per customer on each side: a customer who owns a large share of
all transactions never lands in one oversized join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import control_trim, field, parse_amount, parse_date, parse_exact_amount, parse_int32, split_fields, strip_cr
from millrace.operators.staging import parsed_once
from millrace.operators.latest import delivery_date, latest_delivery_per_key

# The nine comma-separated fields of a transaction line, in order.
TXN_FIELDS = ("txn_id", "txn_date", "cust_id", "amount", "category", "product", "city", "state", "payment")
MONEY = "decimal(18,2)"

_DIGITS = "^[0-9]+\\z"


def _reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or NULL when all pass."""
    out = None
    for failed, message in checks:
        out = F.when(failed, F.lit(message)) if out is None else out.when(failed, F.lit(message))
    return out


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions plus ``line`` and ``reason`` (NULL for a well-formed line).

    A well-formed line has exactly nine comma fields, an all-digit id, a valid
    ``MM-dd-yyyy`` date and an amount with an optional minus and at most two
    decimals. Text fields are kept exactly as given.

    The line is split once in its own projection; the typed fields and the
    reason then refer to that column, so no field re-splits the line.
    """
    split = lines.select("path", "byte_offset", "line", split_fields(strip_cr(F.col("line")), ",").alias("_f"))
    parts = F.col("_f")
    typed = split.select(
        "path",
        "byte_offset",
        field(parts, 1).alias("txn_id"),
        parse_date(field(parts, 2), "MM-dd-yyyy").alias("txn_date"),
        field(parts, 3).alias("cust_id"),
        parse_amount(field(parts, 4)).alias("amount"),
        *[field(parts, i + 1).alias(name) for i, name in enumerate(TXN_FIELDS) if i >= 4],
        "line",
        F.size(parts).alias("_n"),
    )
    reason = _reason(
        (F.col("line").isNull(), "missing line"),
        (F.col("_n") != 9, "expected 9 fields"),
        (~F.col("txn_id").rlike(_DIGITS), "txn_id is not all digits"),
        (F.col("txn_date").isNull(), "invalid date"),
        (F.col("amount").isNull(), "invalid amount"),
    )
    return parsed_once(typed.select(*[c for c in typed.columns if c != "_n"], reason.alias("reason")))


def valid_transactions(lines: DataFrame) -> DataFrame:
    """Well-formed transaction lines as typed rows (repeated deliveries included)."""
    parsed = parse_transactions(lines)
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def current_transactions(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current version per ``txn_id`` among well-formed lines.

    ``columns`` names the fields a caller needs (all by default). The newest
    version is chosen by an aggregate over a struct of the kept fields, and
    Catalyst cannot prune fields inside it, so narrowing them here is what
    keeps the shuffle on ``txn_id`` small.
    """
    valid = valid_transactions(lines)
    if columns is not None:
        keep = ["txn_id", *[c for c in columns if c not in ("txn_id", "path", "byte_offset")], "path", "byte_offset"]
        valid = valid.select(*keep)
    return latest_delivery_per_key(valid, ["txn_id"])


def parse_customers(lines: DataFrame) -> DataFrame:
    """Typed customers plus ``line`` and ``reason``.

    A well-formed line has exactly five comma fields and an all-digit id; the
    age is NULL unless field 4 is an integer.
    """
    split = lines.select("path", "byte_offset", "line", split_fields(strip_cr(F.col("line")), ",").alias("_f"))
    parts = F.col("_f")
    typed = split.select(
        "path",
        "byte_offset",
        field(parts, 1).alias("cust_id"),
        field(parts, 2).alias("first_name"),
        field(parts, 3).alias("last_name"),
        parse_int32(field(parts, 4)).alias("age"),
        field(parts, 5).alias("profession"),
        "line",
        F.size(parts).alias("_n"),
    )
    reason = _reason(
        (F.col("line").isNull(), "missing line"),
        (F.col("_n") != 5, "expected 5 fields"),
        (~F.col("cust_id").rlike(_DIGITS), "cust_id is not all digits"),
    )
    return parsed_once(typed.select(*[c for c in typed.columns if c != "_n"], reason.alias("reason")))


def _split_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Lines with their fields in a ``_f`` array, computed once."""
    return lines.select(split_fields(strip_cr(F.col("line")), sep).alias("_f"))


def customer_names(lines: DataFrame) -> DataFrame:
    """``cust_id, name``: the smallest first name (byte order) of each id with two or more fields."""
    parts = F.col("_f")
    named = parsed_once(
        _split_lines(lines, ",").select(field(parts, 1).alias("cust_id"), field(parts, 2).alias("first_name"))
    )
    return named.where(F.col("first_name").isNotNull()).groupBy("cust_id").agg(F.min("first_name").alias("name"))


def customer_professions(lines: DataFrame) -> DataFrame:
    """``cust_id, profession``: smallest trimmed, lower-cased profession of five-field lines."""
    parts = F.col("_f")
    rows = _split_lines(lines, ",").where(F.size(parts) == 5).select(
        field(parts, 1).alias("cust_id"), F.lower(control_trim(field(parts, 5))).alias("profession")
    )
    return rows.groupBy("cust_id").agg(F.min("profession").alias("profession"))


def counted_transactions(lines: DataFrame) -> DataFrame:
    """``cust_id, amount`` of every line with four or more fields and an amount with any number of decimals."""
    parts = F.col("_f")
    amounts = parsed_once(
        _split_lines(lines, ",").select(
            field(parts, 3).alias("cust_id"),
            parse_exact_amount(control_trim(field(parts, 4))).alias("amount"),
            F.size(parts).alias("_n"),
        )
    )
    return amounts.where((F.col("_n") >= 4) & F.col("amount").isNotNull()).drop("_n")


def _money_sum(col: str) -> Column:
    return F.sum(col).cast(MONEY)


def totals_per_customer(txns: DataFrame) -> DataFrame:
    """``cust_id, txn_count, total`` from rows with ``cust_id`` and ``amount``; the total is exact, not rounded."""
    return txns.groupBy("cust_id").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total"))


def customer_totals(customer_lines: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Full outer totals: every id on either side with name, count and exact total.

    Repeated customer lines never multiply totals, because both sides are
    reduced to one row per id before the join.
    """
    return named_totals(customer_names(customer_lines), totals_per_customer(counted_transactions(txn_lines)))


def named_totals(names: DataFrame, totals: DataFrame) -> DataFrame:
    """Full outer join of names and exact totals per customer; only here totals are rounded, halves away from zero."""
    joined = names.join(totals, "cust_id", "full")
    return joined.select(
        "cust_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce(F.round("total", 2), F.lit(0)).cast(MONEY).alias("total"),
    )


def customers_without_transactions(customer_lines: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """``cust_id, name`` of customers that no transaction line (three or more fields) names."""
    parts = F.col("_f")
    named = _split_lines(txn_lines, ",").where(F.size(parts) >= 3).select(field(parts, 3).alias("cust_id")).distinct()
    return customer_names(customer_lines).join(named, "cust_id", "left_anti")


def category_totals(current: DataFrame) -> DataFrame:
    """``cust_id, category, txn_count, total`` over current transactions."""
    return current.groupBy("cust_id", "category").agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total")
    )


def state_city_totals(current: DataFrame) -> DataFrame:
    """``state, city, txn_count, total`` with cities trimmed and lower-cased."""
    keyed = current.select("state", F.lower(control_trim(F.col("city"))).alias("city"), "amount")
    return keyed.groupBy("state", "city").agg(F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total"))


def monthly_revenue(current: DataFrame) -> DataFrame:
    """``year, month, txn_count, total, refunds`` by the month of the transaction date."""
    refund = F.when(F.col("amount") < 0, F.col("amount"))
    return (
        current.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _money_sum("amount").alias("total"),
            F.coalesce(F.sum(refund).cast(MONEY), F.lit(0).cast(MONEY)).alias("refunds"),
        )
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "txn_count", "total", "refunds")
    )


def top_customers_by_spend(current: DataFrame, k: int = 100) -> DataFrame:
    """``place, cust_id, total, txn_count``: highest totals first, ties by id as text."""
    from millrace.operators.words import rank_top

    totals = totals_per_customer(current).select("cust_id", "total", "txn_count")
    return rank_top(totals, [F.col("total").desc(), F.col("cust_id").asc()], k)


def payment_method_mix(current: DataFrame) -> DataFrame:
    """``payment, txn_count, total, share`` with payment words trimmed and lower-cased.

    The grouped result (one row per payment word) is materialized once in the
    shared checkpoint folder; the denominator is then a scalar subquery over
    that small table, so the transactions are deduplicated and grouped only
    once and no step gathers rows into a single task.
    """
    from millrace.session import cut_lineage

    keyed = current.select(F.lower(control_trim(F.col("payment"))).alias("payment"), "amount")
    grouped = cut_lineage(
        keyed.groupBy("payment").agg(F.count(F.lit(1)).alias("txn_count"), _money_sum("amount").alias("total"))
    )
    everything = grouped.select(F.sum("txn_count").cast("double")).scalar()
    return grouped.withColumn("share", F.col("txn_count").cast("double") / everything)


def unknown_customer_transactions(customer_lines: DataFrame, current: DataFrame) -> DataFrame:
    """``txn_id, cust_id, txn_date, amount`` of current transactions whose id has no customer line.

    Spark broadcasts the known ids when they are few. Otherwise both sides are
    shuffled, and AQE splits the partition of a customer with very many
    transactions.
    """
    parts = F.col("_f")
    known = _split_lines(customer_lines, ",").where(F.size(parts) >= 2).select(field(parts, 1).alias("cust_id")).distinct()
    return current.join(known, "cust_id", "left_anti").select("txn_id", "cust_id", "txn_date", "amount")


def totals_by_profession(customer_lines: DataFrame, current: DataFrame) -> DataFrame:
    """``profession, customers, txn_count, total``; a NULL profession collects ids with none."""
    per_customer = totals_per_customer(current)
    with_profession = per_customer.join(customer_professions(customer_lines), "cust_id", "left")
    return with_profession.groupBy("profession").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        _money_sum("total").alias("total"),
    )


def activity_span(current: DataFrame) -> DataFrame:
    """``cust_id, first_date, last_date, span_days, active_months, txn_count`` per customer.

    ``span_days`` is the number of days from the first to the last current
    transaction; ``active_months`` counts the distinct calendar months with
    one. The distinct months are counted per (customer, month) first, so a
    customer with a large share of the transactions still sends one row per
    month and task.
    """
    month = F.trunc("txn_date", "month")
    per_month = current.groupBy("cust_id", month.alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last")
    )
    per_customer = per_month.groupBy("cust_id").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("_n").cast("bigint").alias("txn_count"),
    )
    return per_customer.select(
        "cust_id",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        "active_months",
        "txn_count",
    )


def delivery_lag(valid: DataFrame) -> DataFrame:
    """``lag_days, lines``: well-formed lines per number of days between transaction and delivery.

    The delivery date is taken from the line's ``delivery=`` folder; lines
    without one are counted under a NULL lag.
    """
    lag = F.datediff(delivery_date(F.col("path")), F.col("txn_date")).cast("int")
    return valid.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("lines"))


def corrections(valid: DataFrame) -> DataFrame:
    """``txn_id, versions, amounts, first_amount, current_amount`` of ids delivered with differing amounts.

    ``versions`` counts the well-formed lines of the id, ``amounts`` its
    distinct amounts; the first and current amounts come from the oldest and
    newest delivery (ties by path, then byte offset). One grouped pass, with
    partial aggregation before the shuffle on ``txn_id``.
    """
    order = F.struct(delivery_date(F.col("path")), F.col("path"), F.col("byte_offset"))
    per_id = valid.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("amount").alias("amounts"),
        F.min_by("amount", order).alias("first_amount"),
        F.max_by("amount", order).alias("current_amount"),
    )
    return per_id.where(F.col("amounts") > 1)


def approx_customers_per_state(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """``state, customers``: HyperLogLog estimate of distinct buyers per state.

    Each group keeps one sketch of ``2**lg_k`` registers (about 0.8% relative
    standard error at the default), merged across tasks.
    """
    # The sketch leaves out empty strings, but an empty id is an id like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), "cust_id"), lg_k)
    return valid.groupBy("state").agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers"))
