"""Customer and transaction jobs over ``customer_lines`` and ``txn_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import sales_history
from millrace.operators import transactions as ops
from millrace.plans.outputs import write_validated
from millrace.plans.upsert import merge_in_place, merge_latest
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_line_table

CUSTOMERS = "customer_lines"
TXNS = "txn_lines"

# Shared steps of the reference SQL: typed, well-formed and current transactions.
_TXN_STEPS_SQL = r"""
WITH split AS (
  SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines
), typed AS (
  SELECT path, byte_offset, f[1] AS txn_id,
         CASE WHEN regexp_matches(f[2], '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
              THEN CAST(TRY_STRPTIME(f[2], '%m-%d-%Y') AS DATE) END AS txn_date,
         f[3] AS cust_id,
         CASE WHEN regexp_matches(f[4], '^-?[0-9]+(\.[0-9]{1,2})?$')
              THEN TRY_CAST(f[4] AS DECIMAL(18,2)) END AS amount,
         f[5] AS category, f[6] AS product, f[7] AS city, f[8] AS state, f[9] AS payment, len(f) AS nf
  FROM split
), valid AS (
  SELECT * EXCLUDE (nf) FROM typed
  WHERE nf = 9 AND regexp_matches(txn_id, '^[0-9]+$') AND txn_date IS NOT NULL AND amount IS NOT NULL
), current AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') DESC NULLS LAST,
             path DESC, byte_offset DESC) = 1
), cust AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM customer_lines
), names AS (
  SELECT f[1] AS cust_id, min(f[2]) AS name FROM cust WHERE len(f) >= 2 GROUP BY f[1]
)
"""

# Reference SQL: typed rows of well-formed transaction lines.
TXN_PARSE_VALIDATE_SQL = _TXN_STEPS_SQL + """
SELECT path, byte_offset, txn_id, txn_date, cust_id, amount, category, product, city, state, payment FROM valid
"""

# Reference SQL: the current version of each transaction.
TXN_DEDUP_SQL = _TXN_STEPS_SQL + """
SELECT txn_id, txn_date, cust_id, amount, path, byte_offset FROM current
"""

# Reference SQL: full outer customer totals over all counting lines.
CUSTOMER_TOTALS_SQL = _TXN_STEPS_SQL + r"""
, counted AS (
  SELECT f[3] AS cust_id,
         CASE WHEN regexp_matches(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(36,20)) END AS amount
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines)
  WHERE len(f) >= 4
), totals AS (
  SELECT cust_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total
  FROM counted WHERE amount IS NOT NULL GROUP BY cust_id
)
SELECT coalesce(n.cust_id, t.cust_id) AS cust_id, coalesce(n.name, '') AS name,
       coalesce(t.txn_count, 0) AS txn_count, coalesce(t.total, CAST(0 AS DECIMAL(18,2))) AS total
FROM names n FULL OUTER JOIN totals t ON n.cust_id = t.cust_id
"""

# Reference SQL: customers with the share of customers below them as scores from 1 to 5.
CUSTOMER_VALUE_SEGMENTS_SQL = _TXN_STEPS_SQL + """
, totals AS (
  SELECT cust_id, max(txn_date) AS last_date, count(*) AS txns, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM current GROUP BY cust_id
)
SELECT cust_id, last_date, txns, total,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_date) - 1)) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY txns) - 1)) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY total) - 1)) // count(*) OVER () AS INTEGER) AS value
FROM totals
"""

# Reference SQL: typed rows of well-formed customer lines.
CUSTOMER_PARSE_VALIDATE_SQL = r"""
WITH split AS (
  SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM customer_lines
)
SELECT path, byte_offset, f[1] AS cust_id, f[2] AS first_name, f[3] AS last_name,
       CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END AS age,
       f[5] AS profession
FROM split WHERE len(f) = 5 AND regexp_matches(f[1], '^[0-9]+$')
"""

# Reference SQL: current transactions per customer and category.
CUSTOMER_CATEGORY_TOTALS_SQL = _TXN_STEPS_SQL + """
SELECT cust_id, category, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM current GROUP BY cust_id, category
"""

# Reference SQL: current transactions per state and normalized city.
STATE_CITY_TOTALS_SQL = _TXN_STEPS_SQL + r"""
SELECT state, lower(regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM current GROUP BY ALL
"""

# Reference SQL: count, total and refunds per month of the transaction date.
MONTHLY_REVENUE_SQL = _TXN_STEPS_SQL + """
SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS refunds
FROM current GROUP BY ALL
"""

# Reference SQL: the 100 customers with the highest current spend.
TOP_CUSTOMERS_BY_SPEND_SQL = _TXN_STEPS_SQL + """
, totals AS (
  SELECT cust_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS txn_count FROM current GROUP BY cust_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, cust_id) AS INTEGER) AS place, cust_id, total, txn_count
FROM totals ORDER BY total DESC, cust_id LIMIT 100
"""

# Reference SQL: current transactions of ids with no customer line.
UNKNOWN_CUSTOMER_TXNS_SQL = _TXN_STEPS_SQL + """
SELECT txn_id, cust_id, txn_date, amount FROM current
WHERE cust_id NOT IN (SELECT f[1] FROM cust WHERE len(f) >= 2)
"""

# Reference SQL: customers that no transaction line names.
CUSTOMERS_WITHOUT_TXNS_SQL = _TXN_STEPS_SQL + r"""
SELECT cust_id, name FROM names
WHERE cust_id NOT IN (
  SELECT f[3] FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines) WHERE len(f) >= 3
)
"""

# Reference SQL: current transactions per customer profession.
TOTALS_BY_PROFESSION_SQL = _TXN_STEPS_SQL + r"""
, professions AS (
  SELECT f[1] AS cust_id, min(lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS profession
  FROM cust WHERE len(f) = 5 GROUP BY f[1]
)
SELECT p.profession, count(DISTINCT c.cust_id) AS customers, count(*) AS txn_count,
       CAST(sum(c.amount) AS DECIMAL(18,2)) AS total
FROM current c LEFT JOIN professions p ON c.cust_id = p.cust_id
GROUP BY p.profession
"""

# Reference SQL: well-formed lines per delivery lag in days.
TXN_DELIVERY_LAG_SQL = _TXN_STEPS_SQL + """
SELECT CAST(datediff('day', txn_date,
         CAST(TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS lines
FROM valid GROUP BY ALL
"""

# Reference SQL: transaction ids delivered with more than one distinct amount.
TXN_CORRECTIONS_SQL = _TXN_STEPS_SQL + """
, ordered AS (
  SELECT *, TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS delivered FROM valid
)
SELECT txn_id, count(*) AS versions, count(DISTINCT amount) AS amounts,
       arg_min(amount, (delivered, path, byte_offset)) AS first_amount,
       arg_max(amount, (delivered, path, byte_offset)) AS current_amount
FROM ordered GROUP BY txn_id HAVING count(DISTINCT amount) > 1
"""

# Reference SQL: count, total and share of current transactions per payment word.
PAYMENT_METHOD_MIX_SQL = _TXN_STEPS_SQL + r"""
, keyed AS (
  SELECT lower(regexp_replace(payment, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS payment, amount FROM current
)
SELECT payment, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM current) AS DOUBLE) AS share
FROM keyed GROUP BY payment
"""

# Reference SQL: first and last current transaction, span and active months per customer.
CUSTOMER_ACTIVITY_SPAN_SQL = _TXN_STEPS_SQL + """
SELECT cust_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
       CAST(datediff('day', min(txn_date), max(txn_date)) AS INTEGER) AS span_days,
       count(DISTINCT date_trunc('month', txn_date)) AS active_months, count(*) AS txn_count
FROM current GROUP BY cust_id
"""

# Reference SQL: customers by the month of their first current transaction.
CUSTOMER_COHORTS_SQL = _TXN_STEPS_SQL + """
, dated AS (
  SELECT cust_id, amount, date_trunc('month', txn_date) AS month,
         date_trunc('month', min(txn_date) OVER (PARTITION BY cust_id)) AS cohort
  FROM current
), sizes AS (SELECT cohort, count(DISTINCT cust_id) AS customers FROM dated GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       customers, count(DISTINCT cust_id) AS active, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month, customers
"""

# Reference SQL: products with common customers.
PRODUCTS_BOUGHT_TOGETHER_SQL = _TXN_STEPS_SQL + """
, bought AS (SELECT DISTINCT cust_id, product FROM current),
sold AS (SELECT product, count(*) AS n FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers,
       count(*) * (SELECT count(DISTINCT cust_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.product < b.product
JOIN sold x ON x.product = a.product JOIN sold y ON y.product = b.product
GROUP BY ALL
"""

# Reference SQL: every month's revenue as known at each later month end.
REVENUE_AS_REPORTED_SQL = _TXN_STEPS_SQL + """
, delivered AS (
  SELECT *, CAST(TRY_STRPTIME(regexp_extract(path, 'delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS day
  FROM valid
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE)
         AS report_month
  FROM delivered
), known AS (
  SELECT report_month, txn_date, amount FROM months JOIN delivered ON day < report_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY report_month, txn_id ORDER BY day DESC, path DESC, byte_offset DESC) = 1
)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS sale_month, report_month, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM known GROUP BY ALL
"""


def _txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, TXNS)


def _customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, CUSTOMERS)


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return ops.current_transactions(_txn_lines(spark, folder), list(columns) if columns else None)


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions counted and summed per customer id, full outer over both sides."""
    return ops.customer_totals(_customer_lines(spark, folder).select("line"), _txn_lines(spark, folder).select("line"))


def txn_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed transaction lines."""
    parsed = ops.parse_transactions(_txn_lines(spark, folder))
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def customer_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed customer lines."""
    parsed = ops.parse_customers(_customer_lines(spark, folder))
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def txn_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every transaction id."""
    return _current(spark, folder, "txn_date", "cust_id", "amount").select(
        "txn_id", "txn_date", "cust_id", "amount", "path", "byte_offset"
    )


def customer_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions counted and summed per customer and category."""
    return ops.category_totals(_current(spark, folder, "cust_id", "category", "amount"))


def state_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions per state and normalized city."""
    return ops.state_city_totals(_current(spark, folder, "state", "city", "amount"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and refunds of current transactions per calendar month."""
    return ops.monthly_revenue(_current(spark, folder, "txn_date", "amount"))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest current spend."""
    return ops.top_customers_by_spend(_current(spark, folder, "cust_id", "amount"), k=100)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and share of current transactions per payment method."""
    return ops.payment_method_mix(_current(spark, folder, "payment", "amount"))


def unknown_customer_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions of customer ids with no customer line."""
    current = _current(spark, folder, "cust_id", "txn_date", "amount")
    return ops.unknown_customer_transactions(_customer_lines(spark, folder).select("line"), current)


def customers_without_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that no transaction line names."""
    return ops.customers_without_transactions(
        _customer_lines(spark, folder).select("line"), _txn_lines(spark, folder).select("line")
    )


def totals_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, count and total of current transactions per profession."""
    current = _current(spark, folder, "cust_id", "amount")
    return ops.totals_by_profession(_customer_lines(spark, folder).select("line"), current)


def approx_distinct_customers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per state over every well-formed line."""
    return ops.approx_customers_per_state(ops.valid_transactions(_txn_lines(spark, folder)))


def customer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last current transaction, days between them and active months per customer."""
    return ops.activity_span(_current(spark, folder, "cust_id", "txn_date"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers and their spending per month since their first transaction."""
    return sales_history.customer_cohorts(_current(spark, folder, "cust_id", "txn_date", "amount"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products with common customers, and how much likelier they are than by chance."""
    return sales_history.products_bought_together(_current(spark, folder, "cust_id", "product"))


def revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale month's revenue as it was known at every later month end."""
    return sales_history.revenue_as_reported(ops.valid_transactions(_txn_lines(spark, folder)))


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored by how recently, how often and how much they buy."""
    return sales_history.value_segments(_current(spark, folder, "cust_id", "txn_date", "amount"))


def txn_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed transaction lines per delivery lag in days."""
    return ops.delivery_lag(ops.valid_transactions(_txn_lines(spark, folder)))


def txn_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids whose deliveries disagree on the amount, with first and current amount."""
    return ops.corrections(ops.valid_transactions(_txn_lines(spark, folder)))


def write_customer_totals(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``name<TAB>count<TAB>total`` lines, the total to six decimals.

    With ``mode="overwrite"`` Spark replaces the output of earlier runs in ``out``.
    """
    totals = customer_totals(spark, folder)
    write_text(totals, out, ["name", "txn_count", F.col("total").cast("decimal(24,6)")], mode=mode)


def write_txn_validation(spark: SparkSession, folder: str, table: str, quarantine: str) -> dict[str, int]:
    """Write typed transactions and quarantined lines; returns accepted and rejected counts."""
    parsed = ops.parse_transactions(_txn_lines(spark, folder))
    typed = [c for c in parsed.columns if c not in ("line", "reason")]
    return write_validated(parsed, typed, table, quarantine)


def write_customer_validation(spark: SparkSession, folder: str, table: str, quarantine: str) -> dict[str, int]:
    """Write typed customers and quarantined lines; returns accepted and rejected counts."""
    parsed = ops.parse_customers(_customer_lines(spark, folder))
    typed = [c for c in parsed.columns if c not in ("line", "reason")]
    return write_validated(parsed, typed, table, quarantine)


def upsert_transactions(spark: SparkSession, folder: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Merge the current transactions into the Parquet table at ``table``, keyed by ``txn_id``.

    The merge keeps, per id, the newest of the stored and the incoming
    versions, so rerunning on the same input leaves the table unchanged. By
    default each merge writes a new version of the table beside the old one.
    With ``mode="overwrite"`` the table is one plain Parquet folder, in which
    changed parts are replaced.
    """
    merge = merge_in_place if mode == "overwrite" else merge_latest
    return merge(spark, txn_dedup(spark, folder), table, ["txn_id"])
