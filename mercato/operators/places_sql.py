"""Reference SQL (DuckDB) over the raw tables for the reports on places, baskets and comments."""

from mercato.functions.numeric import exact_round_sql
from mercato.operators.model_sql import DIM_PRODUCT_SQL, FACT_ORDER_ITEMS_SQL

LOCATIONS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, median(CAST(geolocation_lat AS DOUBLE)) AS latitude,
       median(CAST(geolocation_lng AS DOUBLE)) AS longitude, COUNT(*) AS points
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation
      WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180)
GROUP BY 1
"""

DELIVERY_BY_DISTANCE_SQL = f"""
WITH places AS ({LOCATIONS_SQL}),
items AS (
  SELECT f.*, 12742 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
         * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS km
  FROM ({FACT_ORDER_ITEMS_SQL}) f
  JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id) JOIN sellers s USING (seller_id)
  LEFT JOIN places a ON a.zip_code_prefix = s.seller_zip_code_prefix
  LEFT JOIN places b ON b.zip_code_prefix = c.customer_zip_code_prefix
  WHERE f.is_late IS NOT NULL)
SELECT CASE WHEN km < 100 THEN 'under 100 km' WHEN km < 500 THEN '100-499 km' WHEN km < 1000 THEN '500-999 km'
            WHEN km < 2000 THEN '1000-1999 km' WHEN km >= 2000 THEN '2000 km and over' ELSE 'unknown' END AS distance_band,
       COUNT(*) AS delivered_items, COUNT(*) FILTER (is_late) AS late_items,
       {exact_round_sql("100 * COUNT(*) FILTER (is_late)", "COUNT(*)", 1)} AS pct_late,
       {exact_round_sql("SUM(delivered_date - date_key)", "COUNT(delivered_date - date_key)", 1)} AS avg_delivery_days,
       {exact_round_sql("SUM(freight_value) * 100", "100 * COUNT(freight_value)", 2)} AS avg_freight
FROM items GROUP BY 1
"""

_PLAIN = r"trim(regexp_replace(lower(strip_accents({0})), ' +', ' ', 'g'))"

PERSON_PLACE_HISTORY_SQL = f"""
WITH orders AS (
  SELECT customer_unique_id, customer_city AS city, customer_state AS state, order_purchase_timestamp AS bought, order_id,
         {_PLAIN.format("customer_city")} AS c, {_PLAIN.format("customer_state")} AS s
  FROM (SELECT DISTINCT * FROM order_headers) JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR c IS DISTINCT FROM lag(c) OVER w OR s IS DISTINCT FROM lag(s) OVER w AS moved
  FROM orders WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
numbered AS (
  SELECT *, SUM(moved::INT) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id ROWS UNBOUNDED PRECEDING)::INT AS version
  FROM marked),
counted AS (SELECT customer_unique_id, version, COUNT(*) AS orders FROM numbered GROUP BY 1, 2)
SELECT customer_unique_id, version, city, state, bought AS valid_from,
       lead(bought) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, orders
FROM numbered JOIN counted USING (customer_unique_id, version) WHERE moved
"""

CITY_SPELLING_DIRECTORY_SQL = f"""
WITH places AS (
  SELECT customer_state AS state, customer_city AS city FROM (SELECT DISTINCT * FROM customers)
  UNION ALL SELECT seller_state, seller_city FROM (SELECT DISTINCT * FROM sellers)
  UNION ALL SELECT geolocation_state, geolocation_city FROM (SELECT DISTINCT * FROM geolocation)),
uses AS (SELECT upper(trim(state)) AS state, city, COUNT(*) AS uses FROM places WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT state, city, uses,
       trim(first_value(city) OVER (PARTITION BY state, {_PLAIN.format("city")} ORDER BY uses DESC, city)) AS standard_city
FROM uses
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, category_english FROM ({FACT_ORDER_ITEMS_SQL}) JOIN ({DIM_PRODUCT_SQL}) USING (product_id)
  WHERE order_status NOT IN ('canceled', 'unavailable')),
single AS (SELECT category_english AS category, COUNT(*) AS n FROM held GROUP BY 1),
both_held AS (
  SELECT a.category_english AS category_a, b.category_english AS category_b, COUNT(*) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category_english < b.category_english GROUP BY 1, 2)
SELECT category_a, category_b, a.n AS orders_a, b.n AS orders_b, p.n AS orders_both,
       {exact_round_sql("p.n * (SELECT COUNT(DISTINCT order_id) FROM held)", "a.n * b.n", 2)} AS lift
FROM both_held p JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b
"""

REVIEW_COMPLAINT_WORDS_SQL = f"""
WITH rated AS (
  SELECT review_score <= 2 AS bad, list_distinct(list_concat(
           coalesce(regexp_extract_all(lower(nfc_normalize(review_comment_title)), '\\p{{L}}+'), []),
           coalesce(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\\p{{L}}+'), []))) AS words
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IN (1, 2, 4, 5)),
total AS (SELECT COUNT(*) FILTER (bad) AS bad, COUNT(*) FILTER (NOT bad) AS good FROM rated WHERE len(words) > 0),
counted AS (
  SELECT word, COUNT(*) FILTER (bad) AS bad_reviews, COUNT(*) FILTER (NOT bad) AS good_reviews
  FROM (SELECT bad, unnest(words) AS word FROM rated) GROUP BY 1 HAVING COUNT(*) >= 30)
SELECT word, bad_reviews, good_reviews, {exact_round_sql("100 * bad_reviews", "total.bad", 2)} AS pct_of_bad,
       {exact_round_sql("100 * good_reviews", "total.good", 2)} AS pct_of_good
FROM counted, total
"""
