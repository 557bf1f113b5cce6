"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from mercato.operators.model_sql import WAREHOUSE_CTES as _W


def _check(name: str, count_sql: str, ctes: str = _W) -> str:
    return f"""
WITH {ctes},
c AS (SELECT CAST(({count_sql}) AS BIGINT) AS n)
SELECT '{name}' AS check_name, n AS affected_count FROM c WHERE n > 0
"""


CHECK_ROW_PARITY_SQL = _check(
    "check_row_parity",
    "abs((SELECT COUNT(*) FROM staged_items) - (SELECT COUNT(*) FROM fact))")
CHECK_DUPLICATE_ITEMS_SQL = _check(
    "check_duplicate_items",
    "(SELECT COUNT(*) FROM fact) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, order_item_id FROM fact))")
CHECK_NULL_AMOUNTS_SQL = _check(
    "check_null_amounts",
    "SELECT COUNT(*) FROM fact WHERE price IS NULL OR freight_value IS NULL")
CHECK_NEGATIVE_AMOUNTS_SQL = _check(
    "check_negative_amounts",
    "SELECT COUNT(*) FROM fact WHERE price < 0 OR freight_value < 0")
CHECK_NULL_CATEGORY_SQL = _check(
    "check_null_category",
    "SELECT COUNT(*) FROM dim_product WHERE category_english IS NULL")
CHECK_DUPLICATE_CUSTOMERS_SQL = _check(
    "check_duplicate_customers",
    "SELECT COUNT(*) - COUNT(DISTINCT customer_id) FROM dim_customer")
CHECK_REVIEW_RANGE_SQL = _check(
    "check_review_range",
    "SELECT COUNT(*) FROM fact WHERE review_score IS NOT NULL AND (review_score < 1 OR review_score > 5)")
CHECK_LATE_FLAG_SQL = _check(
    "check_late_flag",
    "SELECT COUNT(*) FROM fact WHERE (is_late AND delivered_date <= estimated_delivery_date)"
    " OR (NOT is_late AND delivered_date > estimated_delivery_date)")

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in (
        CHECK_DUPLICATE_CUSTOMERS_SQL, CHECK_DUPLICATE_ITEMS_SQL, CHECK_LATE_FLAG_SQL,
        CHECK_NEGATIVE_AMOUNTS_SQL, CHECK_NULL_AMOUNTS_SQL, CHECK_NULL_CATEGORY_SQL,
        CHECK_REVIEW_RANGE_SQL, CHECK_ROW_PARITY_SQL)) + " ORDER BY check_name"

CHECK_FACT_CONSTRAINTS_SQL = f"""
WITH {_W},
cal AS (SELECT CAST(d AS DATE) AS date_key FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)),
v AS (
  SELECT 'dim_customer' AS table_name, 'unique:customer_id' AS constraint_name,
         (SELECT COUNT(*) - COUNT(DISTINCT customer_id) FROM dim_customer WHERE customer_id IS NOT NULL) AS n
  UNION ALL SELECT 'dim_customer', 'not_null:customer_id', (SELECT COUNT(*) FROM dim_customer WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customer', 'not_null:customer_unique_id',
                   (SELECT COUNT(*) FROM dim_customer WHERE customer_unique_id IS NULL)
  UNION ALL SELECT 'dim_product', 'unique:product_id',
                   (SELECT COUNT(*) - COUNT(DISTINCT product_id) FROM dim_product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'dim_product', 'not_null:product_id', (SELECT COUNT(*) FROM dim_product WHERE product_id IS NULL)
  UNION ALL SELECT 'dim_seller', 'unique:seller_id',
                   (SELECT COUNT(*) - COUNT(DISTINCT seller_id) FROM (SELECT DISTINCT * FROM dim_seller) WHERE seller_id IS NOT NULL)
  UNION ALL SELECT 'dim_seller', 'not_null:seller_id', (SELECT COUNT(*) FROM dim_seller WHERE seller_id IS NULL)
  UNION ALL SELECT 'fact_order_items', 'unique:order_id,order_item_id',
                   (SELECT COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)) FROM fact
                    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
  UNION ALL SELECT 'fact_order_items', 'not_null:order_id', (SELECT COUNT(*) FROM fact WHERE order_id IS NULL)
  UNION ALL SELECT 'fact_order_items', 'not_null:order_item_id', (SELECT COUNT(*) FROM fact WHERE order_item_id IS NULL)
  UNION ALL SELECT 'fact_order_items', 'references:date_key',
                   (SELECT COUNT(*) FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM cal))
  UNION ALL SELECT 'fact_order_items', 'references:customer_id',
                   (SELECT COUNT(*) FROM fact WHERE customer_id IS NOT NULL
                      AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'fact_order_items', 'references:product_id',
                   (SELECT COUNT(*) FROM fact WHERE product_id IS NOT NULL
                      AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'fact_order_items', 'references:seller_id',
                   (SELECT COUNT(*) FROM fact WHERE seller_id IS NOT NULL
                      AND seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL))
)
SELECT table_name, constraint_name, CAST(n AS BIGINT) AS affected_count FROM v WHERE n > 0
"""

ORPHAN_ITEM_REPORT_SQL = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM order_items),
h AS (SELECT DISTINCT order_id, customer_id FROM order_headers)
SELECT i.order_id, i.order_item_id,
       CASE WHEN h.order_id IS NULL THEN 'no_order'
            WHEN h.customer_id IS NULL OR h.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer'
            WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
            WHEN i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'no_seller'
       END AS reason
FROM i LEFT JOIN h ON h.order_id = i.order_id
WHERE h.order_id IS NULL
   OR h.customer_id IS NULL OR h.customer_id NOT IN (SELECT customer_id FROM customers)
   OR i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products)
   OR i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM sellers)
"""

STAGING_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, 'duplicate_key' AS check_name,
         CAST(COUNT(*) - COUNT(DISTINCT ({k})) AS BIGINT) AS affected_count
  FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k.split(', '))}
  UNION ALL
  SELECT '{t}', 'null_key', CAST(COUNT(*) AS BIGINT) FROM {t}
  WHERE {' OR '.join(c + ' IS NULL' for c in k.split(', '))}
) WHERE affected_count > 0"""
    for t, k in (("customers", "customer_id"), ("order_headers", "order_id"),
                 ("order_items", "order_id, order_item_id"), ("products", "product_id"),
                 ("sellers", "seller_id"), ("order_payments", "order_id, payment_sequential"),
                 ("category_translation", "product_category_name")))
