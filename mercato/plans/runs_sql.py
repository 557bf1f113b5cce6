"""Reference SQL (DuckDB dialect) for the jobs that store what they compute."""

from mercato.operators.model_sql import WAREHOUSE_CTES as _W
from mercato.operators.reports_sql import DELIVERED_CATEGORY_REVENUE_SQL, MONTHLY_CATEGORY_REVENUE_SQL

WAREHOUSE_REBUILD_SQL = f"""
WITH {_W}
SELECT 'dim_date' AS table_name,
       CAST((SELECT COUNT(*) FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY)) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', CAST((SELECT COUNT(*) FROM dim_customer) AS BIGINT)
UNION ALL SELECT 'dim_product', CAST((SELECT COUNT(*) FROM dim_product) AS BIGINT)
UNION ALL SELECT 'dim_seller', CAST((SELECT COUNT(*) FROM dim_seller) AS BIGINT)
UNION ALL SELECT 'fact_order_items', CAST((SELECT COUNT(*) FROM fact) AS BIGINT)
"""

SNAPSHOT_SQL = MONTHLY_CATEGORY_REVENUE_SQL

FACT_LAYOUT_SQL = f"WITH {_W} SELECT * FROM fact"

DELIVERED_ON_LAYOUT_SQL = DELIVERED_CATEGORY_REVENUE_SQL

PERSON_ORDER_LOOKUP_SQL = f"""
WITH {_W},
per AS (SELECT c.customer_unique_id AS p, COUNT(*) AS n
        FROM fact f JOIN dim_customer c USING (customer_id)
        WHERE c.customer_unique_id IS NOT NULL GROUP BY 1),
top AS (SELECT p FROM per ORDER BY n DESC, p LIMIT 1)
SELECT c.customer_unique_id, f.*
FROM fact f JOIN dim_customer c USING (customer_id)
WHERE c.customer_unique_id = (SELECT p FROM top)
"""

APPROX_TOP_SELLERS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT seller_id, COUNT(*) AS approx_items FROM i GROUP BY 1)
SELECT seller_id, approx_items FROM s WHERE approx_items >= 0.01 * (SELECT COUNT(*) FROM i)
"""

DIM_DATE_SQL = """
WITH b AS (SELECT least(min(CAST(order_purchase_timestamp AS DATE)), min(CAST(order_delivered_customer_date AS DATE)),
                        min(CAST(order_estimated_delivery_date AS DATE))) AS lo,
                  greatest(max(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_delivered_customer_date AS DATE)),
                           max(CAST(order_estimated_delivery_date AS DATE))) AS hi
           FROM order_headers),
d AS (SELECT CAST(x AS DATE) AS date_key
      FROM b, range(make_date(year(b.lo), 1, 1), make_date(year(b.hi) + 1, 1, 1), INTERVAL 1 DAY) t(x))
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month, monthname(date_key) AS month_name,
       CAST(day(date_key) AS INTEGER) AS day, CAST(isodow(date_key) AS INTEGER) AS day_of_week,
       dayname(date_key) AS day_name, isodow(date_key) IN (6, 7) AS is_weekend
FROM d
"""
