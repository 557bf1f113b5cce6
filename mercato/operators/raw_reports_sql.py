"""Reference SQL (DuckDB dialect) for the reports over raw extracts."""

from mercato.functions.numeric import exact_round_sql as _r

DELIVERY_TIME_BY_STATE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
             AND order_delivered_customer_date IS NOT NULL),
c AS (SELECT DISTINCT customer_id, customer_state FROM customers),
d AS (SELECT c.customer_state,
             date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS us
      FROM o JOIN c USING (customer_id))
SELECT customer_state, COUNT(*) AS delivered_orders,
       {_r('SUM(us)', 'COUNT(*) * 86400000000', 2)} AS avg_delivery_days,
       {_r('MAX(us)', '86400000000', 2)} AS max_delivery_days
FROM d GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ORDER_STATUS_MONTHLY_COUNTS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
g AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, order_status,
             COUNT(*) AS orders FROM o GROUP BY 1, 2)
SELECT month, order_status, orders,
       {_r('100 * orders', 'SUM(orders) OVER (PARTITION BY month)', 2)} AS pct_of_month
FROM g ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM order_payments),
g AS (SELECT payment_type, payment_installments, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(payment_value) AS DECIMAL(20,2)) AS total_value
      FROM p GROUP BY 1, 2)
SELECT *, {_r('CAST(total_value * 100 AS HUGEINT)', 'payments * 100', 2)} AS avg_value FROM g
"""

PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, COALESCE(SUM(price), 0) + COALESCE(SUM(freight_value), 0) AS item_total
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, COALESCE(SUM(payment_value), 0) AS payment_total
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
b AS (SELECT COALESCE(i.order_id, p.order_id) AS order_id,
             CAST(COALESCE(i.item_total, 0) AS DECIMAL(20,2)) AS item_total,
             CAST(COALESCE(p.payment_total, 0) AS DECIMAL(20,2)) AS payment_total
      FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, item_total, payment_total, CAST(payment_total - item_total AS DECIMAL(21,2)) AS difference
FROM b WHERE item_total <> payment_total
"""

CATEGORY_TRANSLATION_GAPS_SQL = """
WITH gp AS (SELECT DISTINCT product_id, product_category_name FROM products p
            WHERE product_category_name IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM category_translation t
                              WHERE t.product_category_name = p.product_category_name
                                AND t.product_category_name_english IS NOT NULL)),
it AS (SELECT DISTINCT * FROM order_items)
SELECT gp.product_category_name, COUNT(DISTINCT gp.product_id) AS products,
       COUNT(it.order_id) AS items
FROM gp LEFT JOIN it ON it.product_id = gp.product_id
GROUP BY 1 ORDER BY 1
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews),
s AS (SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS review_month, review_score,
             date_diff('second', review_creation_date, review_answer_timestamp) AS sec FROM r)
SELECT review_month, review_score, COUNT(*) AS reviews, COUNT(sec) AS answered,
       {_r('SUM(sec)', 'COUNT(sec) * 3600', 2)} AS avg_answer_hours,
       {_r('MAX(sec)', '3600', 2)} AS max_answer_hours
FROM s GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
