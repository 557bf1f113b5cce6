"""Reference SQL (DuckDB dialect) for the warehouse model, over views named after the raw extracts.

Written independently of the DataFrame code so tests can compare the two.
`WAREHOUSE_CTES` defines staged tables, dimensions and the fact as common table
expressions that the report SQL builds on.
"""

WAREHOUSE_CTES = """
staged_items AS (SELECT DISTINCT * FROM order_items),
staged_headers AS (SELECT DISTINCT * FROM order_headers),
staged_customers AS (SELECT DISTINCT * FROM customers),
payment_totals AS (
    SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(20,2)) AS order_payment_total
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
ranked_reviews AS (
    SELECT order_id, review_id, review_score,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY review_creation_date DESC NULLS FIRST,
                                       review_answer_timestamp DESC NULLS FIRST,
                                       review_id DESC, review_score DESC NULLS LAST) AS rn
    FROM order_reviews
),
newest_review AS (SELECT order_id, review_id, review_score FROM ranked_reviews WHERE rn = 1),
dim_customer AS (
    SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state
    FROM staged_customers
),
dim_product AS (
    SELECT p.product_id,
           COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category_english,
           p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
           p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
    FROM products p LEFT JOIN category_translation t
      ON t.product_category_name = p.product_category_name
),
dim_seller AS (SELECT seller_id, seller_city AS city, seller_state AS state FROM sellers),
fact AS (
    SELECT i.order_id, i.order_item_id,
           CAST(h.order_purchase_timestamp AS DATE) AS date_key,
           h.customer_id, i.product_id, i.seller_id, h.order_status,
           i.price, i.freight_value, pt.order_payment_total, nr.review_score,
           CAST(h.order_delivered_customer_date AS DATE) AS delivered_date,
           CAST(h.order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
           CASE WHEN h.order_delivered_customer_date IS NULL OR h.order_estimated_delivery_date IS NULL
                THEN NULL
                ELSE CAST(h.order_delivered_customer_date AS DATE) > CAST(h.order_estimated_delivery_date AS DATE)
           END AS is_late
    FROM staged_items i
    JOIN staged_headers h ON h.order_id = i.order_id
    LEFT JOIN payment_totals pt ON pt.order_id = i.order_id
    LEFT JOIN newest_review nr ON nr.order_id = i.order_id
    WHERE h.customer_id IN (SELECT customer_id FROM customers)
      AND i.product_id IN (SELECT product_id FROM products)
      AND i.seller_id IN (SELECT seller_id FROM sellers)
),
valid AS (
    SELECT * FROM fact WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
)
"""

FACT_ORDER_ITEMS_SQL = f"WITH {WAREHOUSE_CTES} SELECT * FROM fact"

DIM_CUSTOMER_SQL = f"WITH {WAREHOUSE_CTES} SELECT * FROM dim_customer"

DIM_PRODUCT_SQL = f"WITH {WAREHOUSE_CTES} SELECT * FROM dim_product"

DIM_SELLER_SQL = f"WITH {WAREHOUSE_CTES} SELECT DISTINCT * FROM dim_seller"

ORDER_PAYMENT_TOTALS_SQL = f"WITH {WAREHOUSE_CTES} SELECT * FROM payment_totals"

LATEST_REVIEW_SQL = f"WITH {WAREHOUSE_CTES} SELECT * FROM newest_review"

DELIVERY_FLAGS_SQL = """
SELECT order_id,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
       CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
            ELSE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
       END AS is_late
FROM (SELECT DISTINCT * FROM order_headers)
"""

SURROGATE_KEY_ASSIGNMENT_SQL = f"""
WITH {WAREHOUSE_CTES},
fk AS (SELECT order_id, order_item_id, customer_id, product_id, seller_id,
              row_number() OVER (ORDER BY order_id, order_item_id) AS fact_key FROM fact),
ck AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM dim_customer),
pk AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM dim_product),
sk AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS seller_key FROM dim_seller)
SELECT fk.order_id, fk.order_item_id, fk.fact_key, ck.customer_key, pk.product_key, sk.seller_key
FROM fk LEFT JOIN ck USING (customer_id) LEFT JOIN pk USING (product_id) LEFT JOIN sk USING (seller_id)
"""
