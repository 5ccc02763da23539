"""Jobs over web pages and people's reviews of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import reputation
from millrace.sources.tables import read_line_table, read_table

# Reference SQL: every URL with the reviews of the other URLs of its host.
URL_REPUTATION_SQL = r"""
WITH split AS (
  SELECT path, byte_offset, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM page_reviews
), used AS (
  SELECT f[1] AS url, CAST(lower(trim(f[3])) = 'good' AS BIGINT) AS good, nullif(lower(regexp_extract(f[1], '^.*?://([^/?#:]*)', 1)), '') AS host
  FROM split
  WHERE len(f) = 3 AND regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
    AND lower(trim(f[3])) IN ('good', 'bad')
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY f[2] DESC, path DESC, byte_offset DESC) = 1
), urls AS (
  SELECT url FROM pages WHERE url IS NOT NULL UNION SELECT url FROM used
), counts AS (
  SELECT u.url, nullif(lower(regexp_extract(u.url, '^.*?://([^/?#:]*)', 1)), '') AS host,
         coalesce(h.good, 0) - CASE WHEN h.host IS NULL THEN 0 ELSE coalesce(o.good, 0) END AS good,
         coalesce(h.n, 0) - CASE WHEN h.host IS NULL OR o.url IS NULL THEN 0 ELSE 1 END AS n,
         (a.good - coalesce(o.good, 0)) / nullif(a.n - CASE WHEN o.url IS NULL THEN 0 ELSE 1 END, 0) AS p
  FROM urls u LEFT JOIN used o ON o.url = u.url
  LEFT JOIN (SELECT host, sum(good) AS good, count(*) AS n FROM used WHERE host IS NOT NULL GROUP BY host) h
    ON h.host = nullif(lower(regexp_extract(u.url, '^.*?://([^/?#:]*)', 1)), '')
  CROSS JOIN (SELECT sum(good) AS good, count(*) AS n FROM used) a
)
SELECT url, host, CAST(good AS BIGINT) AS good, CAST(n - good AS BIGINT) AS bad, (good + p) / (n + 1) AS reputation FROM counts
"""


def url_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL with its host's reviews and the reputation that follows from them."""
    reviews = reputation.latest_reviews(read_line_table(spark, folder, "page_reviews"))
    return reputation.url_reputation(read_table(spark, folder, "pages"), reviews)
