"""Reference SQL (DuckDB) over the raw tables for whole orders, the category tree and column profiles."""

from mercato.operators.model_sql import WAREHOUSE_CTES
from mercato.sources.schemas import RAW_SCHEMAS

PAYMENT_ALLOCATION_SQL = f"""
WITH {WAREHOUSE_CTES},
weighed AS (
  SELECT order_id, order_item_id, product_id, seller_id, CAST(order_payment_total * 100 AS HUGEINT) AS total,
         CAST(greatest(COALESCE(price, 0) + COALESCE(freight_value, 0), 0) * 100 AS HUGEINT) AS own FROM fact),
parts AS (
  SELECT *, CASE WHEN SUM(own) OVER o = 0 THEN 1 ELSE own END AS part,
         CASE WHEN SUM(own) OVER o = 0 THEN COUNT(*) OVER o ELSE SUM(own) OVER o END::HUGEINT AS whole
  FROM weighed WINDOW o AS (PARTITION BY order_id)),
shares AS (SELECT *, total * part // whole AS share, total * part % whole AS lost FROM parts)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST((share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id)
                               <= total - SUM(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END)::DECIMAL(20,0) * 0.01
            AS DECIMAL(20,2)) AS allocated_payment
FROM shares
"""

DAILY_ORDER_BACKLOG_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved,
         order_delivered_carrier_date::DATE AS handed_over, order_delivered_customer_date::DATE AS delivered,
         order_estimated_delivery_date::DATE AS estimated
  FROM order_headers
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)),
days AS (SELECT unnest(generate_series(MIN(bought), MAX(bought), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day,
       COUNT(*) FILTER (bought IS NOT NULL AND NOT COALESCE(handed_over <= day, FALSE)
                        AND NOT COALESCE(approved <= day, FALSE)) AS awaiting_approval,
       COUNT(*) FILTER (NOT COALESCE(handed_over <= day, FALSE) AND approved <= day) AS awaiting_dispatch,
       COUNT(*) FILTER (handed_over <= day) AS in_transit,
       COUNT(*) FILTER (estimated < day) AS past_estimate
FROM days LEFT JOIN o ON bought <= day AND (delivered IS NULL OR delivered > day)
GROUP BY day
"""

CATEGORY_TREE_REVENUE_SQL = f"""
WITH {WAREHOUSE_CTES},
names AS (SELECT COALESCE(product_category_name, 'unknown') AS name, SUM(price) AS revenue, COUNT(*) AS items
          FROM valid JOIN products USING (product_id) GROUP BY 1),
begun AS (SELECT name, n, array_to_string(string_split(name, '_')[1:n], '_') AS start
          FROM (SELECT name, unnest(range(1, len(string_split(name, '_')) + 1)) AS n FROM names)),
shared AS (SELECT max_by(a.start, a.n) AS start FROM begun a JOIN begun b ON a.start = b.start AND a.n = b.n AND a.name < b.name
           GROUP BY a.name, b.name),
nodes AS (SELECT name AS node FROM names UNION SELECT start FROM shared),
above AS (SELECT a.node, max_by(b.node, length(b.node)) AS parent, COUNT(*) AS many
          FROM nodes a JOIN nodes b ON starts_with(a.node, b.node || '_') GROUP BY 1)
SELECT node, parent, CAST(COALESCE(many, 0) + 1 AS INT) AS level, COUNT(*) AS categories,
       CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue, CAST(SUM(items) AS BIGINT) AS items_sold
FROM nodes LEFT JOIN above USING (node) JOIN names ON name = node OR starts_with(name, node || '_')
GROUP BY ALL
"""

EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value "
    f"FROM {table}" for table, schema in RAW_SCHEMAS.items() for c in schema.names)


def _list(table: str, *fields: str) -> str:
    """Each order's distinct rows of a table as a sorted list of records."""
    record = ", ".join(f"{f} := {f}" for f in fields)
    return (f"SELECT order_id, list(struct_pack({record}) ORDER BY {', '.join(f'{f} NULLS FIRST' for f in fields)}) AS found "
            f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY order_id")


ORDER_JSON_EXPORT_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state,
       COALESCE(i.found, []) AS items, COALESCE(p.found, []) AS payments, COALESCE(r.found, []) AS reviews
FROM (SELECT DISTINCT * FROM order_headers) LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
LEFT JOIN ({_list("order_items", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")}) i
  USING (order_id)
LEFT JOIN ({_list("order_payments", "payment_sequential", "payment_type", "payment_installments", "payment_value")}) p USING (order_id)
LEFT JOIN ({_list("order_reviews", "review_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp")}) r USING (order_id)
"""
