"""Reference SQL for the plans over products and for the star refreshed by upsert (see ``star_sql``)."""

from __future__ import annotations

from starforge.plans.star_sql import STAR_CTES

PRODUCT_CATALOG_SQL = STAR_CTES.rstrip() + """,
worded AS (
  SELECT stock_code, src_file, src_line,
         nullif(trim(regexp_replace(nfc_normalize(upper(nfc_normalize(description))), '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g')), '') AS wording
  FROM enriched WHERE stock_code IS NOT NULL
),
ranked AS (
  SELECT stock_code, wording, count(*) AS n,
         row_number() OVER (PARTITION BY stock_code ORDER BY wording IS NULL, count(*) DESC, max((src_file, src_line)) DESC) AS rank
  FROM worded GROUP BY 1, 2
)
SELECT stock_code, coalesce(max(wording) FILTER (rank = 1), 'SIN DESCRIPCIÓN') AS description, count(wording) AS wordings,
       sum(n) AS line_count, coalesce(max(n) FILTER (rank = 1 AND wording IS NOT NULL), 0) AS agreeing_lines, any_value(p.description) AS last_description
FROM ranked JOIN dim_product p USING (stock_code) GROUP BY stock_code"""

REVENUE_CHANGE_DRIVERS_SQL = STAR_CTES.rstrip() + """,
monthly AS (
  SELECT coalesce(product_key, -1) AS product, date_trunc('month', sale_date)::DATE AS month, sum(quantity)::DOUBLE AS units, sum(gross_amount) AS revenue
  FROM fact_sales JOIN dim_date USING (date_key) WHERE is_cancelled = 0 AND quantity > 0 AND gross_amount IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly),
pairs AS (
  SELECT m.month, n.units, n.revenue, o.units AS old_units, o.revenue AS old_revenue
  FROM months m CROSS JOIN (SELECT DISTINCT product FROM monthly) p
  LEFT JOIN monthly n ON n.product = p.product AND n.month = m.month
  LEFT JOIN monthly o ON o.product = p.product AND o.month = m.month - INTERVAL 1 MONTH
)
SELECT month AS month_start, coalesce(round(sum(revenue), 2), 0) AS revenue, coalesce(round(sum(old_revenue), 2), 0) AS previous_revenue,
       coalesce(sum((units - old_units) * (old_revenue / old_units)), 0) AS volume_effect,
       coalesce(sum((revenue / units - old_revenue / old_units) * units), 0) AS price_effect,
       coalesce(sum(revenue) FILTER (old_units IS NULL), 0)::DOUBLE AS added_effect,
       coalesce(-sum(old_revenue) FILTER (units IS NULL), 0)::DOUBLE AS dropped_effect
FROM pairs WHERE month > (SELECT min(month) FROM months) GROUP BY month"""

UNUSUAL_LINES_SQL = STAR_CTES.rstrip() + """,
prices AS (SELECT product_key, quantile_disc(unit_price, 0.5) AS usual_price FROM fact_sales WHERE is_cancelled = 0 AND unit_price > 0 GROUP BY 1),
quantities AS (SELECT product_key, quantile_disc(quantity, 0.5) AS usual_quantity FROM fact_sales WHERE is_cancelled = 0 AND quantity > 0 GROUP BY 1),
judged AS (
  SELECT *, coalesce(unit_price <> 0 AND (abs(unit_price) > usual_price * 10 OR abs(unit_price) * 10 < usual_price), false) AS odd_price,
         coalesce(abs(quantity) > usual_quantity * 100, false) AS odd_quantity
  FROM fact_sales JOIN dim_product USING (product_key) LEFT JOIN prices USING (product_key) LEFT JOIN quantities USING (product_key)
)
SELECT sale_key, invoice_no, stock_code, quantity, usual_quantity, unit_price, usual_price, gross_amount,
       CASE WHEN odd_price AND odd_quantity THEN 'both' WHEN odd_price THEN 'price' ELSE 'quantity' END AS reason
FROM judged WHERE odd_price OR odd_quantity"""

WEEKLY_DEMAND_FORECAST_SQL = STAR_CTES.replace("WITH", "WITH RECURSIVE", 1).rstrip() + """,
ahead AS (SELECT date_trunc('week', max(sale_date) + 1)::DATE AS monday FROM dim_date),
weekly AS (
  SELECT stock_code, date_trunc('week', sale_date)::DATE AS week, sum(quantity)::DOUBLE AS units
  FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key) WHERE is_cancelled = 0 AND quantity > 0 GROUP BY 1, 2
),
series AS MATERIALIZED (
  SELECT s.stock_code, s.first_week, s.week, coalesce(w.units, 0) AS units
  FROM (SELECT stock_code, min(week) AS first_week, unnest(generate_series(min(week), any_value(monday) - 7, INTERVAL 7 DAY))::DATE AS week
        FROM weekly, ahead GROUP BY 1) s
  LEFT JOIN weekly w USING (stock_code, week)
),
levels AS (
  SELECT stock_code, week, w / 10 AS weight, units AS level, 0::DOUBLE AS squares FROM series, range(1, 10) t(w) WHERE week = first_week
  UNION ALL
  SELECT l.stock_code, s.week, weight, level + weight * (s.units - level), squares + (s.units - level) ** 2
  FROM levels l JOIN series s ON s.stock_code = l.stock_code AND s.week = l.week + 7
),
fits AS (SELECT *, min(squares) OVER (PARTITION BY stock_code) AS least FROM levels, ahead WHERE week = monday - 7),
best AS (SELECT stock_code, min_by((weight, squares, level), weight) AS b FROM fits WHERE squares <= least * (1 + 1e-9) GROUP BY 1)
SELECT stock_code, min(first_week) AS first_week, count(*)::INTEGER AS weeks, avg(units) AS mean_units, any_value(b[1]) AS weight,
       CASE WHEN count(*) > 1 THEN sqrt(any_value(b[2]) / (count(*) - 1)) END AS typical_error, any_value(monday) AS forecast_week, any_value(b[3]) AS forecast_units
FROM series JOIN best USING (stock_code), ahead GROUP BY stock_code"""

UPSERT_SALES_STAR_SQL = STAR_CTES.replace(
    "FROM invoice_lines", "FROM (SELECT DISTINCT ON (src_file, src_line) * FROM invoice_lines ORDER BY src_file, src_line, landed_at DESC)"
) + "SELECT * FROM fact_sales"
