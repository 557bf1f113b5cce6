"""Reference SQL (DuckDB dialect) for the reports, built on the warehouse CTEs.

Percentages and means use the same exact half-away-from-zero rounding, written
with integer arithmetic so the database's decimal division plays no part.
"""

from mercato.functions.numeric import exact_round_sql as _r
from mercato.operators.model_sql import WAREHOUSE_CTES as _W


def _c(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


MONTHLY_REVENUE_TREND_SQL = f"""
WITH {_W},
m AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS month,
             CAST(SUM(price + freight_value) AS DECIMAL(20,2)) AS revenue
      FROM valid GROUP BY 1),
w AS (SELECT month, revenue,
             lag(revenue) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue,
             SUM({_c('revenue')}) OVER (ORDER BY month NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             COUNT(revenue) OVER (ORDER BY month NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
      FROM m)
SELECT month, revenue, prev_month_revenue,
       {_r(f"100 * ({_c('revenue')} - {_c('prev_month_revenue')})", _c('prev_month_revenue'), 1)} AS mom_growth_pct,
       {_r('s3', 'n3 * 100', 2)} AS revenue_3mo_moving_avg
FROM w ORDER BY month NULLS LAST
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {_W},
pp AS (SELECT p.category_english, v.product_id,
              CAST(SUM(v.price) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) AS units_sold
       FROM valid v JOIN dim_product p USING (product_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category_english
                                        ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS rank_in_category
      FROM pp)
SELECT * FROM r WHERE rank_in_category <= 3 ORDER BY category_english, rank_in_category, product_id
"""

COHORT_RETENTION_SQL = f"""
WITH {_W},
pm AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', v.date_key) AS DATE) AS month
       FROM valid v JOIN dim_customer c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL),
co AS (SELECT person, MIN(month) AS cohort_month FROM pm GROUP BY person),
act AS (SELECT co.cohort_month,
               CAST((year(pm.month) * 12 + month(pm.month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER) AS month_offset,
               COUNT(DISTINCT pm.person) AS active_customers
        FROM pm JOIN co USING (person) WHERE co.cohort_month IS NOT NULL GROUP BY 1, 2),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM co WHERE cohort_month IS NOT NULL GROUP BY 1)
SELECT act.cohort_month, act.month_offset, act.active_customers, sz.cohort_customers,
       {_r('100 * act.active_customers', 'sz.cohort_customers', 1)} AS retention_pct
FROM act JOIN sz USING (cohort_month) ORDER BY 1, 2 NULLS LAST
"""

RFM_SEGMENTATION_SQL = f"""
WITH {_W},
anchor AS (SELECT MAX(date_key) AS a FROM fact),
pv AS (SELECT c.customer_unique_id, MAX(v.date_key) AS last_date,
              COUNT(DISTINCT v.order_id) AS frequency, CAST(SUM(v.price) AS DECIMAL(20,2)) AS monetary
       FROM valid v JOIN dim_customer c USING (customer_id) GROUP BY 1),
base AS (SELECT customer_unique_id, CAST(date_diff('day', last_date, (SELECT a FROM anchor)) AS INTEGER) AS recency_days,
                frequency, monetary FROM pv),
s AS (SELECT *,
             CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id ASC NULLS LAST) AS INTEGER) AS recency_score,
             CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS INTEGER) AS frequency_score,
             CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS INTEGER) AS monetary_score
      FROM base)
SELECT customer_unique_id, recency_days, frequency, monetary, recency_score, frequency_score, monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total
FROM s
"""

RFM_SCORE_DISTRIBUTION_SQL = f"""
WITH rfm AS ({RFM_SEGMENTATION_SQL}),
g AS (SELECT rfm_total, COUNT(*) AS persons, SUM({_c('monetary')}) AS m, COUNT(monetary) AS n FROM rfm GROUP BY 1)
SELECT rfm_total, persons,
       {_r('100 * persons', '(SELECT COUNT(*) FROM rfm)', 2)} AS pct_of_persons,
       {_r('m', 'n * 100', 2)} AS avg_monetary
FROM g ORDER BY rfm_total
"""

DELIVERED_CATEGORY_REVENUE_SQL = f"""
WITH {_W}
SELECT p.category_english, COUNT(*) AS items_sold, CAST(SUM(f.price) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_product p USING (product_id)
WHERE f.order_status = 'delivered'
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, 1
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
WITH {_W},
m AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS month,
             CAST(SUM(price + freight_value) AS DECIMAL(20,2)) AS revenue
      FROM valid GROUP BY 1)
SELECT month, revenue,
       CAST(SUM(revenue) OVER (ORDER BY month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS cumulative_revenue,
       {_r(f"100 * {_c('revenue')}", f"(SELECT SUM({_c('revenue')}) FROM m)", 2)} AS pct_of_total_revenue
FROM m ORDER BY month NULLS LAST
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {_W},
c AS (SELECT p.category_english, CAST(SUM(v.price) AS DECIMAL(20,2)) AS category_revenue
      FROM valid v JOIN dim_product p USING (product_id) GROUP BY 1)
SELECT category_english, category_revenue,
       {_r(f"100 * {_c('category_revenue')}", f"(SELECT SUM({_c('category_revenue')}) FROM c)", 2)} AS pct_of_total_revenue
FROM c ORDER BY category_revenue DESC NULLS FIRST, 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {_W}
SELECT CAST(date_trunc('month', v.date_key) AS DATE) AS month, p.category_english,
       CAST(SUM(v.price) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS items_sold
FROM valid v JOIN dim_product p USING (product_id)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH mcr AS ({MONTHLY_CATEGORY_REVENUE_SQL}),
g AS (SELECT month, category_english, revenue,
             lag(revenue) OVER (PARTITION BY category_english ORDER BY month NULLS LAST) AS prev_revenue
      FROM mcr)
SELECT month, category_english, revenue, prev_revenue,
       {_r(f"100 * ({_c('revenue')} - {_c('prev_revenue')})", _c('prev_revenue'), 1)} AS growth_pct
FROM g
"""


def _late_sql(group_expr: str, group_name: str, source: str, count_name: str, late_name: str,
              with_late_mean: bool, threshold: int = 30) -> str:
    late_mean = (f", {_r('SUM(CASE WHEN is_late THEN d END)', 'COUNT_IF(is_late)', 1)} AS avg_days_late_when_late"
                 if with_late_mean else "")
    return f"""
WITH {_W},
src AS ({source})
SELECT {group_expr} AS {group_name}, COUNT(*) AS {count_name}, COUNT_IF(is_late) AS {late_name},
       {_r('100 * COUNT_IF(is_late)', 'COUNT(*)', 1)} AS pct_late,
       {_r('SUM(d)', 'COUNT(*)', 1)} AS avg_days_vs_estimate{late_mean}
FROM src GROUP BY 1 HAVING COUNT(*) >= {threshold}
"""


LATE_DELIVERY_BY_STATE_SQL = _late_sql(
    "state", "state",
    "SELECT c.state, f.is_late, date_diff('day', f.estimated_delivery_date, f.delivered_date) AS d "
    "FROM fact f JOIN dim_customer c USING (customer_id) WHERE f.is_late IS NOT NULL",
    "delivered_items", "late_items", True)

LATE_DELIVERY_BY_STATE_PER_ORDER_SQL = _late_sql(
    "state", "state",
    "SELECT DISTINCT f.order_id, c.state, f.is_late, "
    "date_diff('day', f.estimated_delivery_date, f.delivered_date) AS d "
    "FROM fact f JOIN dim_customer c USING (customer_id) WHERE f.is_late IS NOT NULL",
    "delivered_orders", "late_orders", False)

SELLER_LATE_DELIVERY_RATE_SQL = _late_sql(
    "seller_id", "seller_id",
    "SELECT seller_id, is_late, date_diff('day', estimated_delivery_date, delivered_date) AS d "
    "FROM fact WHERE is_late IS NOT NULL",
    "delivered_items", "late_items", False)

CATEGORY_LATE_DELIVERY_RATE_SQL = f"""
WITH {_W}
SELECT p.category_english, COUNT(*) AS delivered_items, COUNT_IF(f.is_late) AS late_items,
       {_r('100 * COUNT_IF(f.is_late)', 'COUNT(*)', 1)} AS pct_late
FROM fact f JOIN dim_product p USING (product_id)
WHERE f.is_late IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 30
"""

REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL = f"""
WITH {_W},
o AS (SELECT DISTINCT order_id,
             CASE WHEN is_late THEN 'late' WHEN NOT is_late THEN 'on_time' ELSE 'not_delivered' END AS outcome,
             review_score FROM fact)
SELECT outcome, COUNT(*) AS orders, COUNT(review_score) AS reviewed_orders,
       {_r('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review_score
FROM o GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {_W},
cal AS (SELECT CAST(d AS DATE) AS date_key FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d))
SELECT CAST(isodow(cal.date_key) AS INTEGER) AS day_of_week, dayname(cal.date_key) AS day_name,
       isodow(cal.date_key) IN (6, 7) AS is_weekend,
       COUNT(*) AS items_sold, CAST(SUM(v.price) AS DECIMAL(20,2)) AS revenue
FROM valid v JOIN cal USING (date_key)
GROUP BY 1, 2, 3 ORDER BY 1
"""

QUARTERLY_STATE_REVENUE_SQL = f"""
WITH {_W}
SELECT CAST(year(v.date_key) AS INTEGER) AS year, CAST(quarter(v.date_key) AS INTEGER) AS quarter, c.state,
       COUNT(DISTINCT v.order_id) AS orders, CAST(SUM(v.price) AS DECIMAL(20,2)) AS revenue
FROM valid v JOIN dim_customer c USING (customer_id)
WHERE v.date_key IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 NULLS LAST
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {_W}
SELECT c.customer_unique_id, MIN(v.date_key) AS first_purchase_date, MAX(v.date_key) AS last_purchase_date,
       COUNT(DISTINCT v.order_id) AS orders, COUNT(*) AS items,
       CAST(SUM(v.price) AS DECIMAL(20,2)) AS spend, CAST(SUM(v.freight_value) AS DECIMAL(20,2)) AS freight
FROM valid v JOIN dim_customer c USING (customer_id)
GROUP BY 1
"""

SELLER_REVENUE_SHARE_SQL = f"""
WITH {_W},
s AS (SELECT seller_id, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS items_sold FROM valid GROUP BY 1)
SELECT seller_id, revenue, items_sold,
       {_r(f"100 * {_c('revenue')}", f"(SELECT SUM({_c('revenue')}) FROM s)", 2)} AS pct_of_total_revenue
FROM s
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH {_W},
s AS (SELECT c.state, CAST(SUM(v.price) AS DECIMAL(20,2)) AS price_total,
             CAST(SUM(v.freight_value) AS DECIMAL(20,2)) AS freight_total
      FROM valid v JOIN dim_customer c USING (customer_id) GROUP BY 1)
SELECT state, price_total, freight_total,
       {_r(f"100 * {_c('freight_total')}", _c('price_total'), 2)} AS freight_pct
FROM s ORDER BY state NULLS LAST
"""

SELLER_MONTHLY_TOP3_SQL = f"""
WITH {_W},
s AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, seller_id,
             CAST(SUM(price) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS items_sold
      FROM valid GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS FIRST) AS BIGINT) AS rank_in_month
      FROM s)
SELECT * FROM r WHERE rank_in_month <= 3 ORDER BY month NULLS LAST, rank_in_month, seller_id
"""

MONTHLY_ORDER_PAYMENTS_SQL = f"""
WITH {_W},
o AS (SELECT order_id, ANY_VALUE(date_key) AS date_key, ANY_VALUE(order_payment_total) AS order_payment_total,
             SUM(price + freight_value) AS item_revenue
      FROM valid GROUP BY order_id)
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, COUNT(*) AS orders,
       COUNT(order_payment_total) AS paid_orders,
       CAST(SUM(order_payment_total) AS DECIMAL(20,2)) AS payments_total,
       CAST(SUM(item_revenue) AS DECIMAL(20,2)) AS item_revenue
FROM o GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH {_W},
pairs AS (SELECT DISTINCT p.category_english, f.order_id, f.review_score
          FROM fact f JOIN dim_product p USING (product_id) WHERE f.review_score IS NOT NULL)
SELECT category_english, COUNT(*) AS reviewed_orders,
       {_r('SUM(review_score)', 'COUNT(*)', 2)} AS avg_review_score,
       COUNT_IF(review_score IN (1, 2)) AS low_score_orders
FROM pairs GROUP BY 1 ORDER BY 1
"""

STATE_ROUTE_DELIVERY_SQL = f"""
WITH {_W},
src AS (SELECT s.state AS seller_state, c.state AS customer_state, f.is_late,
               date_diff('day', f.estimated_delivery_date, f.delivered_date) AS d
        FROM fact f JOIN dim_seller s USING (seller_id) JOIN dim_customer c USING (customer_id)
        WHERE f.is_late IS NOT NULL)
SELECT seller_state, customer_state, COUNT(*) AS delivered_items, COUNT_IF(is_late) AS late_items,
       {_r('100 * COUNT_IF(is_late)', 'COUNT(*)', 1)} AS pct_late,
       {_r('SUM(d)', 'COUNT(*)', 1)} AS avg_days_vs_estimate
FROM src GROUP BY 1, 2 HAVING COUNT(*) >= 30
"""

BASKET_SIZE_MIX_SQL = f"""
WITH {_W},
o AS (SELECT order_id, ANY_VALUE(is_late) AS is_late, COUNT(*) AS items, COUNT(DISTINCT seller_id) AS sellers,
             SUM(price) AS r FROM valid GROUP BY order_id)
SELECT CAST(items AS BIGINT) AS items, CAST(sellers AS BIGINT) AS sellers, COUNT(*) AS orders,
       CAST(SUM(r) AS DECIMAL(20,2)) AS revenue, COUNT(is_late) AS delivered_orders,
       {_r('100 * COUNT_IF(is_late)', 'COUNT(is_late)', 1)} AS pct_late
FROM o GROUP BY 1, 2 ORDER BY 1, 2
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH {_W},
d AS (SELECT DISTINCT c.customer_unique_id AS person, v.date_key
      FROM valid v JOIN dim_customer c USING (customer_id)
      WHERE v.date_key IS NOT NULL AND c.customer_unique_id IS NOT NULL),
g AS (SELECT person, date_key,
             date_diff('day', lag(date_key) OVER (PARTITION BY person ORDER BY date_key), date_key) AS gap,
             row_number() OVER (PARTITION BY person ORDER BY date_key) AS nth,
             CAST(date_trunc('month', min(date_key) OVER (PARTITION BY person)) AS DATE) AS cohort_month
      FROM d)
SELECT cohort_month, COUNT_IF(nth = 1) AS persons, COUNT_IF(nth = 2) AS repeat_persons, COUNT(gap) AS gaps,
       {_r('SUM(gap)', 'COUNT(gap)', 2)} AS avg_gap_days,
       {_r('100 * COUNT_IF(gap <= 90)', 'COUNT(gap)', 1)} AS pct_gaps_within_90_days
FROM g GROUP BY 1 ORDER BY 1
"""

SELLER_COHORT_RETENTION_SQL = f"""
WITH {_W},
sm AS (SELECT DISTINCT seller_id, CAST(date_trunc('month', date_key) AS DATE) AS month
       FROM valid WHERE seller_id IS NOT NULL),
co AS (SELECT seller_id, MIN(month) AS cohort_month FROM sm GROUP BY 1),
act AS (SELECT co.cohort_month,
               CAST((year(sm.month) * 12 + month(sm.month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER) AS month_offset,
               COUNT(*) AS active_sellers
        FROM sm JOIN co USING (seller_id) WHERE co.cohort_month IS NOT NULL GROUP BY 1, 2),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_sellers FROM co WHERE cohort_month IS NOT NULL GROUP BY 1)
SELECT act.cohort_month, act.month_offset, act.active_sellers, sz.cohort_sellers,
       {_r('100 * act.active_sellers', 'sz.cohort_sellers', 1)} AS retention_pct
FROM act JOIN sz USING (cohort_month) ORDER BY 1, 2 NULLS LAST
"""

DELIVERY_PROMISE_ACCURACY_SQL = f"""
WITH {_W},
o AS (SELECT DISTINCT order_id, date_key, date_diff('day', estimated_delivery_date, delivered_date) AS d
      FROM fact WHERE is_late IS NOT NULL)
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, COUNT(*) AS delivered_orders,
       {_r('100 * COUNT_IF(d < -7)', 'COUNT(*)', 1)} AS pct_early_over_a_week,
       {_r('100 * COUNT_IF(d BETWEEN -7 AND 0)', 'COUNT(*)', 1)} AS pct_within_a_week_early,
       {_r('100 * COUNT_IF(d > 0)', 'COUNT(*)', 1)} AS pct_late
FROM o GROUP BY 1 ORDER BY 1 NULLS LAST
"""

FREIGHT_BY_WEIGHT_BAND_SQL = f"""
WITH {_W},
b AS (SELECT v.freight_value, v.price,
             CASE WHEN p.weight_g IS NULL OR p.weight_g < 0 THEN 'unknown'
                  WHEN p.weight_g < 500 THEN '0-499g'
                  WHEN p.weight_g < 2000 THEN '500-1999g'
                  WHEN p.weight_g < 10000 THEN '2-9.9kg'
                  ELSE '10kg+' END AS weight_band
      FROM valid v JOIN dim_product p USING (product_id)),
g AS (SELECT weight_band, COUNT(*) AS items, COUNT(freight_value) AS nf,
             CAST(SUM(freight_value) AS DECIMAL(20,2)) AS freight_total, CAST(SUM(price) AS DECIMAL(20,2)) AS p
      FROM b GROUP BY 1)
SELECT weight_band, items, freight_total,
       {_r(_c('freight_total'), 'nf * 100', 2)} AS avg_freight_per_item,
       {_r(f"100 * {_c('freight_total')}", _c('p'), 2)} AS freight_pct
FROM g ORDER BY 1
"""

SELLER_RATING_TREND_SQL = f"""
WITH {_W},
o AS (SELECT DISTINCT seller_id, CAST(date_trunc('month', date_key) AS DATE) AS month, order_id, review_score
      FROM valid WHERE review_score IS NOT NULL),
m AS (SELECT seller_id, month, COUNT(*) AS reviewed_orders,
             {_r('SUM(review_score)', 'COUNT(*)', 2)} AS avg_review_score
      FROM o GROUP BY 1, 2)
SELECT seller_id, month, reviewed_orders, avg_review_score,
       lag(avg_review_score) OVER (PARTITION BY seller_id ORDER BY month NULLS LAST) AS prev_avg_review_score
FROM m
"""
