"""Reference SQL for the plans over customers and products in time (see ``star_sql``)."""

from __future__ import annotations

from starforge.plans.star_sql import STAR_CTES

_SALES = STAR_CTES.rstrip() + """,
moves AS (
  SELECT f.*, d.sale_date, t.hour, t.minute, c.customer_id, p.stock_code
  FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_time t USING (time_key)
  JOIN dim_customer c USING (customer_key) LEFT JOIN dim_product p USING (product_key)
)
"""

MATCH_CANCELLATIONS_SQL = _SALES + """
SELECT c.sale_key, any_value(c.invoice_no) AS invoice_no, any_value(c.customer_id) AS customer_id,
       any_value(c.stock_code) AS stock_code, any_value(c.gross_amount) AS gross_amount,
       max_by(s.sale_key, (s.sale_date, s.hour, s.minute, s.sale_key)) AS original_sale_key,
       max_by({'no': s.invoice_no}, (s.sale_date, s.hour, s.minute, s.sale_key)).no AS original_invoice_no,
       max(s.sale_date) AS original_sale_date, any_value(c.sale_date) - max(s.sale_date) AS days_to_cancel
FROM moves c LEFT JOIN moves s
  ON s.is_cancelled = 0 AND s.quantity > 0 AND s.customer_key = c.customer_key AND s.product_key = c.product_key
 AND c.customer_id <> 0 AND (s.sale_date, s.hour, s.minute) <= (c.sale_date, c.hour, c.minute)
WHERE c.is_cancelled = 1
GROUP BY c.sale_key"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _SALES + """,
items AS (SELECT DISTINCT invoice_no, stock_code FROM moves WHERE is_cancelled = 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL),
sizes AS (SELECT stock_code, count(*) AS n FROM items GROUP BY 1),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
pairs AS (SELECT a.stock_code, b.stock_code AS companion_code, count(*) AS shared
          FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2),
ranked AS (
  SELECT p.*, x.n AS baskets, y.n AS companion_baskets, x.n * y.n / total.n AS expected,
         row_number() OVER (PARTITION BY p.stock_code ORDER BY shared * total.n - x.n * y.n DESC, companion_code) AS rank
  FROM pairs p JOIN sizes x USING (stock_code) JOIN sizes y ON y.stock_code = companion_code, total
  WHERE shared * total.n > x.n * y.n
)
SELECT stock_code, rank, companion_code, baskets, companion_baskets, shared AS shared_baskets, expected AS expected_baskets,
       shared / expected AS lift
FROM ranked WHERE rank <= 5"""

COHORT_RETENTION_SQL = _SALES + """,
monthly AS (SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, sum(gross_amount) AS amount
            FROM moves WHERE is_cancelled = 0 AND customer_id <> 0 GROUP BY 1, 2),
followed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM followed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention, round(sum(amount), 2) AS revenue
FROM followed JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

DIM_CUSTOMER_HISTORY_SQL = STAR_CTES.rstrip() + """,
moments AS (
  SELECT customer_id, invoice_ts, max_by(country, (src_file, src_line)) FILTER (country IS NOT NULL) AS country
  FROM enriched WHERE customer_id <> 0 GROUP BY 1, 2
),
changes AS (
  SELECT customer_id, invoice_ts, country, lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS before
  FROM moments WHERE country IS NOT NULL
),
starts AS (
  SELECT m.customer_id, c.country,
         CASE WHEN c.before IS NULL THEN (SELECT min(invoice_ts) FROM moments e WHERE e.customer_id = m.customer_id) ELSE c.invoice_ts END AS valid_from
  FROM (SELECT DISTINCT customer_id FROM moments) m
  LEFT JOIN (SELECT * FROM changes WHERE before IS NULL OR before <> country) c USING (customer_id)
  UNION ALL
  SELECT 0, (SELECT country FROM dim_customer WHERE customer_id = 0), min(invoice_ts) FROM enriched WHERE customer_id = 0 HAVING count(*) > 0
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM starts)
SELECT row_number() OVER (ORDER BY p.customer_id, valid_from) AS history_key, p.customer_id, d.customer_type, p.country,
       coalesce(r.region, 'Otra Región') AS region, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods p JOIN dim_customer d USING (customer_id) LEFT JOIN country_regions r ON r.country = p.country"""

CUSTOMER_COUNTRY_HISTORY_SQL = STAR_CTES.rstrip() + """,
placed AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, country ORDER BY src_file, src_line) AS nth,
         row_number() OVER (PARTITION BY customer_id, country ORDER BY src_file DESC, src_line DESC) AS nth_last
  FROM enriched WHERE customer_id <> 0
),
countries AS (
  SELECT customer_id, country, any_value(region) AS region,
         max(src_file) FILTER (nth = 1) AS first_src_file, max(src_line) FILTER (nth = 1) AS first_src_line, max(invoice_ts) FILTER (nth = 1) AS first_invoice_ts,
         max(src_file) FILTER (nth_last = 1) AS last_src_file, max(src_line) FILTER (nth_last = 1) AS last_src_line, max(invoice_ts) FILTER (nth_last = 1) AS last_invoice_ts,
         count(*) AS line_count, round(sum(gross_amount), 2) AS revenue
  FROM placed GROUP BY 1, 2
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY first_src_file, first_src_line) AS country_no, country, region,
       first_src_file, first_src_line, first_invoice_ts, last_src_file, last_src_line, last_invoice_ts, line_count, revenue,
       row_number() OVER (PARTITION BY customer_id ORDER BY last_src_file DESC, last_src_line DESC) = 1 AS in_dimension
FROM countries"""
