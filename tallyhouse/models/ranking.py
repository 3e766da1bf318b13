"""The view that ranks all staged orders by amount."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.models.staging import STAGING_TABLE
from tallyhouse.sources.warehouse import Warehouse

RANKING_VIEW = "top_revenue"

# Equivalent to row_number() OVER (ORDER BY amount DESC, order_date), which would sort every order
# in one task. A view cannot materialize intermediate results, so ranks are derived from counts:
# orders tied on amount and date are grouped, the groups are ranked within log-scale amount
# buckets, and each group is exploded back into rows in chunks. All decimal(10,2) amounts fit in
# 24,000 buckets.
_RANKING_SQL = """
WITH banded AS (
  SELECT order_date, amount, floor(ln(amount) * 1024) AS band FROM {staged}
),
bands AS (
  SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS orders_above
  FROM banded GROUP BY band
),
ties AS (
  SELECT band, amount, order_date, count(*) AS orders FROM banded GROUP BY ALL
),
runs AS (
  SELECT /*+ BROADCAST(bands) */ order_date, amount, orders,
         orders_above + sum(orders) OVER (
           PARTITION BY band ORDER BY amount DESC, order_date ROWS UNBOUNDED PRECEDING
         ) AS last_rank
  FROM ties JOIN bands USING (band)
),
pieces AS (
  SELECT /*+ REBALANCE(first_rank) */ order_date, amount, last_rank,
         explode(sequence(last_rank - orders + 1, last_rank, 10000)) AS first_rank
  FROM runs
)
SELECT order_date, amount,
       explode(sequence(first_rank, least(first_rank + 9999, last_rank))) AS revenue_rank
FROM pieces
"""


def publish_revenue_ranking(warehouse: Warehouse) -> DataFrame:
    """Publish and return the ranking view, which reflects every rebuild of the staging table."""
    catalog = warehouse.catalog
    if catalog is None:
        raise ValueError("Publishing a view needs a warehouse with a catalog schema.")
    query = _RANKING_SQL.format(staged=catalog.qualify(STAGING_TABLE))
    catalog.create_view(
        RANKING_VIEW, query, "Staged orders, numbered by descending amount."
    )
    return catalog.table(RANKING_VIEW)
