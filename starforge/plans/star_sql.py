"""Reference SQL for the star and its reports, for checking the DataFrame plans.

Each constant is a self-contained query over the raw landing tables ``invoice_lines`` and
``country_regions`` (written for DuckDB, in plain window-function SQL), stating what the
matching plan returns. ``STAR_CTES`` rebuilds staging, enrichment, the four dimensions and
the fact the straightforward way: one ``row_number()`` per key and one window per
keep-last, which is fine as a single-machine reference.
"""

from __future__ import annotations

from starforge.config import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


STAR_CTES = f"""
WITH txt AS (
  SELECT src_file, src_line, landed_at, InvoiceDate AS raw_date, InvoiceNo AS raw_invoice_no,
         StockCode AS raw_stock_code, Description AS raw_description, Quantity AS raw_quantity,
         UnitPrice AS raw_unit_price, CustomerID AS raw_customer_id, Country AS raw_country,
         {_nt('InvoiceNo')} AS invoice_no, {_nt('StockCode')} AS stock_code,
         {_nt('Description')} AS description, {_nt('Quantity')} AS qty_text,
         {_nt('InvoiceDate')} AS date_text, {_nt('UnitPrice')} AS price_text,
         {_nt('CustomerID')} AS cust_text, {_nt('Country')} AS country
  FROM invoice_lines
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(qty_text, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(qty_text AS DECIMAL(12,3)) END AS quantity,
    CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(price_text AS DECIMAL(14,4)) END AS unit_price,
    CASE WHEN regexp_full_match(cust_text, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(cust_text, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS parsed_customer_id,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}})?')
           THEN try_strptime(date_text, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
         WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') END AS invoice_ts
  FROM txt
),
staged AS (
  SELECT src_file, src_line, invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
         parsed_customer_id AS customer_id, country
  FROM parsed WHERE invoice_ts IS NOT NULL
),
enriched AS (
  SELECT s.src_file, s.src_line, s.invoice_no, s.stock_code, s.description, s.quantity, s.invoice_ts,
         s.unit_price, COALESCE(s.customer_id, 0) AS customer_id, s.country,
         CAST(s.invoice_ts AS DATE) AS sale_date, CAST(hour(s.invoice_ts) AS INTEGER) AS hour,
         CAST(minute(s.invoice_ts) AS INTEGER) AS minute,
         CASE WHEN starts_with(s.invoice_no, 'C') THEN 1 ELSE 0 END AS is_cancelled,
         s.quantity * s.unit_price AS gross_amount,
         CASE WHEN COALESCE(s.customer_id, 0) = 0 THEN 'Desconocido' ELSE 'Registrado' END AS customer_type,
         COALESCE(r.region, 'Otra Región') AS region,
         s.customer_id IS NULL AS id_filled
  FROM staged s LEFT JOIN country_regions r ON r.country = s.country
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY sale_date) AS BIGINT) AS date_key, sale_date,
         CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
         CAST(month(sale_date) AS INTEGER) AS month, monthname(sale_date) AS month_name,
         CAST(weekofyear(sale_date) AS INTEGER) AS iso_week, CAST(day(sale_date) AS INTEGER) AS day,
         dayname(sale_date) AS day_name
  FROM (SELECT DISTINCT sale_date FROM enriched)
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY hour, minute) AS BIGINT) AS time_key, hour, minute,
         CASE WHEN hour < 6 THEN 'Madrugada' WHEN hour < 12 THEN 'Mañana'
              WHEN hour < 18 THEN 'Tarde' ELSE 'Noche' END AS day_part
  FROM (SELECT DISTINCT hour, minute FROM enriched)
),
product_lines AS (
  SELECT stock_code, description, src_file, src_line,
         row_number() OVER (PARTITION BY stock_code ORDER BY src_file DESC, src_line DESC) AS from_last,
         count(*) OVER (PARTITION BY stock_code) AS line_count,
         count(description) OVER (PARTITION BY stock_code) AS with_text
  FROM enriched WHERE stock_code IS NOT NULL
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS product_key, stock_code,
         COALESCE(description, 'SIN DESCRIPCIÓN') AS description
  FROM product_lines WHERE from_last = 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
         customer_type, country, region
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file DESC, src_line DESC) AS rn
        FROM enriched) WHERE rn = 1
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY e.src_file, e.src_line) AS BIGINT) AS sale_key, e.invoice_no,
         d.date_key, t.time_key, p.product_key, c.customer_key, e.quantity, e.unit_price, e.gross_amount,
         e.is_cancelled
  FROM enriched e
  LEFT JOIN dim_date d ON d.sale_date = e.sale_date
  LEFT JOIN dim_time t ON t.hour = e.hour AND t.minute = e.minute
  LEFT JOIN dim_product p ON p.stock_code = e.stock_code
  LEFT JOIN dim_customer c ON c.customer_id = e.customer_id
)
"""

STAGE_LINES_SQL = STAR_CTES + "SELECT * FROM staged"

ENRICH_LINES_SQL = STAR_CTES + "SELECT * EXCLUDE (id_filled) FROM enriched"

UNDATED_LINES_SQL = STAR_CTES + """
SELECT src_file, src_line, landed_at, raw_invoice_no AS InvoiceNo, raw_stock_code AS StockCode,
       raw_description AS Description, raw_quantity AS Quantity, raw_date AS InvoiceDate,
       raw_unit_price AS UnitPrice, raw_customer_id AS CustomerID, raw_country AS Country,
       CASE WHEN date_text IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM parsed WHERE invoice_ts IS NULL
"""

STAGED_DATE_RANGE_SQL = STAR_CTES + """
SELECT min(invoice_ts) AS min_invoice_ts, max(invoice_ts) AS max_invoice_ts,
       count(invoice_ts) AS staged_lines, count(*) - count(invoice_ts) AS undated_lines
FROM parsed
"""

PARSE_INVOICE_DATES_SQL = STAR_CTES + """
SELECT raw_date AS invoice_date_text, min(invoice_ts) AS invoice_ts, count(*) AS line_count
FROM parsed GROUP BY raw_date
"""

PARSE_QUANTITIES_SQL = STAR_CTES + """
SELECT raw_quantity AS quantity_text, min(quantity) AS quantity, count(*) AS line_count
FROM parsed GROUP BY raw_quantity
"""

PARSE_UNIT_PRICES_SQL = STAR_CTES + """
SELECT raw_unit_price AS unit_price_text, min(unit_price) AS unit_price, count(*) AS line_count
FROM parsed GROUP BY raw_unit_price
"""

PARSE_CUSTOMER_IDS_SQL = STAR_CTES + """
SELECT raw_customer_id AS customer_id_text, min(COALESCE(parsed_customer_id, 0)) AS customer_id,
       CASE WHEN min(COALESCE(parsed_customer_id, 0)) = 0 THEN 'Desconocido' ELSE 'Registrado' END
         AS customer_type,
       count(*) AS line_count
FROM parsed GROUP BY raw_customer_id
"""

LANDING_NULL_PROFILE_SQL = STAR_CTES + """
SELECT column_name, rows, null_count, unparseable_count FROM (
  SELECT 1 AS o, 'InvoiceNo' AS column_name, count(*) AS rows, count(*) - count(invoice_no) AS null_count,
         0 AS unparseable_count FROM parsed
  UNION ALL SELECT 2, 'StockCode', count(*), count(*) - count(stock_code), 0 FROM parsed
  UNION ALL SELECT 3, 'Description', count(*), count(*) - count(description), 0 FROM parsed
  UNION ALL SELECT 4, 'Quantity', count(*), count(*) - count(qty_text), count(qty_text) - count(quantity) FROM parsed
  UNION ALL SELECT 5, 'InvoiceDate', count(*), count(*) - count(date_text), count(date_text) - count(invoice_ts)
            FROM parsed
  UNION ALL SELECT 6, 'UnitPrice', count(*), count(*) - count(price_text), count(price_text) - count(unit_price)
            FROM parsed
  UNION ALL SELECT 7, 'CustomerID', count(*), count(*) - count(cust_text),
            count(cust_text) - count(parsed_customer_id) FROM parsed
  UNION ALL SELECT 8, 'Country', count(*), count(*) - count(country), 0 FROM parsed
) ORDER BY o
"""

LANDING_FILE_SUMMARY_SQL = STAR_CTES + """
SELECT src_file, min(landed_at) AS landed_at, count(*) AS rows, count(*) - count(invoice_ts) AS undated_rows,
       count(DISTINCT invoice_no) AS invoice_count, min(invoice_ts) AS min_invoice_ts,
       max(invoice_ts) AS max_invoice_ts
FROM parsed GROUP BY src_file
"""

LATE_ARRIVALS_SQL = STAR_CTES + """
SELECT src_file, batch_date, min(landed_at) AS landed_at, count(invoice_ts) AS dated_lines,
       count(*) FILTER (WHERE CAST(invoice_ts AS DATE) < batch_date) AS late_lines,
       max(CASE WHEN CAST(invoice_ts AS DATE) < batch_date
                THEN CAST(date_diff('day', CAST(invoice_ts AS DATE), batch_date) AS INTEGER) END) AS max_lag_days,
       CAST(date_diff('day', batch_date, CAST(min(landed_at) AS DATE)) AS INTEGER) AS landed_after_days
FROM (SELECT *, TRY_CAST(regexp_extract(src_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS batch_date
      FROM parsed)
GROUP BY src_file, batch_date
"""

LANDING_REPEATS_SQL = """
SELECT src_file, sum(copies) AS rows, count(*) AS distinct_lines, sum(copies) - count(*) AS repeated_rows,
       min(copies) >= 2 AS loaded_twice
FROM (SELECT src_file, src_line, count(*) AS copies FROM invoice_lines GROUP BY src_file, src_line)
GROUP BY src_file
"""

COUNTRY_REGION_LOOKUP_SQL = STAR_CTES + """
SELECT s.country, COALESCE(r.region, 'Otra Región') AS region, r.region IS NOT NULL AS mapped, s.line_count
FROM (SELECT country, count(*) AS line_count FROM staged GROUP BY country) s
LEFT JOIN country_regions r ON r.country = s.country
"""

INVOICE_TOTALS_SQL = STAR_CTES + """
SELECT invoice_no, max(is_cancelled) AS is_cancelled, count(*) AS line_count,
       CAST(round(sum(gross_amount), 2) AS DECIMAL(38,2)) AS total_amount, min(invoice_ts) AS first_invoice_ts,
       min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customer_count
FROM enriched WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

CUSTOMERS_WITH_SEVERAL_COUNTRIES_SQL = STAR_CTES + """
SELECT e.customer_id, list_sort(list_distinct(list(e.country))) AS countries, c.country AS last_country,
       c.region AS last_region, count(*) AS line_count
FROM enriched e JOIN dim_customer c USING (customer_id)
WHERE e.customer_id <> 0
GROUP BY e.customer_id, c.country, c.region
HAVING count(DISTINCT e.country) >= 2
"""

PRODUCTS_WITHOUT_DESCRIPTION_SQL = STAR_CTES + """
SELECT d.product_key, d.stock_code, l.src_file AS last_src_file, l.src_line AS last_src_line,
       (l.with_text - CASE WHEN l.description IS NULL THEN 0 ELSE 1 END) > 0 AS had_text, l.line_count
FROM dim_product d JOIN product_lines l ON l.stock_code = d.stock_code AND l.from_last = 1
WHERE d.description = 'SIN DESCRIPCIÓN'
"""

DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"
DIM_TIME_SQL = STAR_CTES + "SELECT * FROM dim_time"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"
FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact_sales"

MANIFEST_SQL = STAR_CTES + """
SELECT * FROM (
  SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
  UNION ALL SELECT 'dim_time', count(*) FROM dim_time
  UNION ALL SELECT 'dim_product', count(*) FROM dim_product
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales)
"""

TABLE_COUNTS_SQL = STAR_CTES + """
SELECT 'DIM_FECHA' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'DIM_HORA', count(*) FROM dim_time
UNION ALL SELECT 'DIM_PRODUCTO', count(*) FROM dim_product
UNION ALL SELECT 'DIM_CLIENTE', count(*) FROM dim_customer
UNION ALL SELECT 'FACT_VENTAS', count(*) FROM fact_sales
"""

NULL_FOREIGN_KEYS_SQL = STAR_CTES + """
SELECT count(*) - count(date_key) AS null_date_key, count(*) - count(time_key) AS null_time_key,
       count(*) - count(product_key) AS null_product_key, count(*) - count(customer_key) AS null_customer_key
FROM fact_sales
"""

_CONSISTENCY = """invoice_no, quantity, unit_price, gross_amount,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(38,2)) AS recomputed,
       CAST(round(gross_amount - quantity * unit_price, 4) AS DECIMAL(38,4)) AS difference"""

MEASURE_CONSISTENCY_SQL = STAR_CTES + f"SELECT {_CONSISTENCY} FROM fact_sales ORDER BY sale_key LIMIT 10"

MEASURE_CONSISTENCY_ALL_SQL = STAR_CTES + f"SELECT sale_key, {_CONSISTENCY} FROM fact_sales"

ORPHAN_FOREIGN_KEYS_SQL = STAR_CTES + """
SELECT 'date_key' AS key_name,
       count(*) FILTER (WHERE f.date_key IS NOT NULL AND d.date_key IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE f.date_key IS NULL) AS null_rows
FROM fact_sales f LEFT JOIN dim_date d USING (date_key)
UNION ALL
SELECT 'time_key', count(*) FILTER (WHERE f.time_key IS NOT NULL AND d.time_key IS NULL),
       count(*) FILTER (WHERE f.time_key IS NULL)
FROM fact_sales f LEFT JOIN dim_time d USING (time_key)
UNION ALL
SELECT 'product_key', count(*) FILTER (WHERE f.product_key IS NOT NULL AND d.product_key IS NULL),
       count(*) FILTER (WHERE f.product_key IS NULL)
FROM fact_sales f LEFT JOIN dim_product d USING (product_key)
UNION ALL
SELECT 'customer_key', count(*) FILTER (WHERE f.customer_key IS NOT NULL AND d.customer_key IS NULL),
       count(*) FILTER (WHERE f.customer_key IS NULL)
FROM fact_sales f LEFT JOIN dim_customer d USING (customer_key)
"""

DIMENSION_KEY_CHECK_SQL = STAR_CTES + """
SELECT 'dim_date' AS table_name, count(*) AS row_count, min(date_key) AS min_key, max(date_key) AS max_key,
       count(DISTINCT date_key) AS distinct_keys, count(DISTINCT sale_date) AS distinct_natural_keys FROM dim_date
UNION ALL SELECT 'dim_time', count(*), min(time_key), max(time_key), count(DISTINCT time_key),
       count(DISTINCT (hour, minute)) FROM dim_time
UNION ALL SELECT 'dim_product', count(*), min(product_key), max(product_key), count(DISTINCT product_key),
       count(DISTINCT stock_code) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), min(customer_key), max(customer_key), count(DISTINCT customer_key),
       count(DISTINCT customer_id) FROM dim_customer
"""

FACT_MATCHES_STAGED_SQL = STAR_CTES + """
SELECT l.landing_rows, l.undated_lines, l.staged_lines, f.fact_rows, f.min_sale_key, f.max_sale_key,
       COALESCE(f.fact_rows = l.staged_lines AND l.staged_lines + l.undated_lines = l.landing_rows
                AND ((f.fact_rows = 0 AND f.min_sale_key IS NULL)
                     OR (f.min_sale_key = 1 AND f.max_sale_key = f.fact_rows)), false) AS ok
FROM (SELECT count(*) AS landing_rows, count(*) - count(invoice_ts) AS undated_lines,
             count(invoice_ts) AS staged_lines FROM parsed) l,
     (SELECT count(*) AS fact_rows, min(sale_key) AS min_sale_key, max(sale_key) AS max_sale_key
      FROM fact_sales) f
"""

REPORT_TOTALS_AGREE_SQL = STAR_CTES + """
, t AS (
  SELECT (SELECT count(*) FROM fact_sales) AS fact_lines,
         (SELECT sum(gross_amount) FROM fact_sales) AS fact_amount,
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_sales GROUP BY is_cancelled)) AS c_lines,
         (SELECT sum(s) FROM (SELECT sum(gross_amount) AS s FROM fact_sales GROUP BY is_cancelled)) AS c_amount,
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_sales JOIN dim_customer USING (customer_key)
                              GROUP BY region)) AS r_lines,
         (SELECT sum(s) FROM (SELECT sum(gross_amount) AS s FROM fact_sales JOIN dim_customer USING (customer_key)
                              GROUP BY region)) AS r_amount,
         (SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_sales JOIN dim_time USING (time_key)
                              GROUP BY day_part)) AS d_lines,
         (SELECT sum(s) FROM (SELECT sum(gross_amount) AS s FROM fact_sales JOIN dim_time USING (time_key)
                              GROUP BY day_part)) AS d_amount
)
SELECT fact_lines, CAST(round(fact_amount, 2) AS DECIMAL(38,2)) AS fact_total,
       CAST(round(c_amount, 2) AS DECIMAL(38,2)) AS by_cancellation_total,
       CAST(round(r_amount, 2) AS DECIMAL(38,2)) AS by_region_total,
       CAST(round(d_amount, 2) AS DECIMAL(38,2)) AS by_day_part_total,
       COALESCE(c_lines, 0) = fact_lines AND COALESCE(r_lines, 0) = fact_lines AND COALESCE(d_lines, 0) = fact_lines
         AS lines_agree,
       c_amount IS NOT DISTINCT FROM fact_amount AND r_amount IS NOT DISTINCT FROM fact_amount
         AND d_amount IS NOT DISTINCT FROM fact_amount AS amounts_agree
FROM t
"""

NULL_AMOUNT_LINES_SQL = STAR_CTES + """
SELECT sale_key, invoice_no, product_key, customer_key, quantity, unit_price,
       CASE WHEN quantity IS NULL AND unit_price IS NULL THEN 'both'
            WHEN quantity IS NULL THEN 'quantity' ELSE 'unit_price' END AS missing
FROM fact_sales WHERE gross_amount IS NULL
"""

NONPOSITIVE_PRICE_LINES_SQL = STAR_CTES + """
SELECT p.stock_code, count(*) FILTER (WHERE f.unit_price = 0) AS zero_lines,
       count(*) FILTER (WHERE f.unit_price < 0) AS negative_lines,
       CAST(round(sum(f.gross_amount), 2) AS DECIMAL(38,2)) AS total_amount
FROM fact_sales f LEFT JOIN dim_product p USING (product_key)
WHERE f.unit_price <= 0 GROUP BY p.stock_code
"""


def _money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


CANCELLATION_SUMMARY_SQL = STAR_CTES + f"""
SELECT is_cancelled, count(*) AS line_count, {_money('sum(gross_amount)')} AS total_amount,
       {_money('avg(abs(gross_amount))')} AS avg_abs_amount
FROM fact_sales GROUP BY is_cancelled ORDER BY is_cancelled
"""

SALES_BY_REGION_SQL = STAR_CTES + f"""
SELECT c.region, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key)
GROUP BY c.region ORDER BY revenue DESC NULLS LAST, c.region LIMIT 10
"""

SALES_BY_DAY_PART_SQL = STAR_CTES + f"""
SELECT t.day_part, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS total_amount
FROM fact_sales f JOIN dim_time t USING (time_key)
GROUP BY t.day_part ORDER BY line_count DESC, t.day_part
"""

TOP_PRODUCTS_SQL = STAR_CTES + f"""
SELECT p.stock_code, p.description, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_product p USING (product_key)
WHERE f.is_cancelled = 0
GROUP BY p.stock_code, p.description ORDER BY revenue DESC NULLS LAST, p.stock_code LIMIT 10
"""

MONTHLY_SALES_SQL = STAR_CTES + f"""
SELECT d.year, d.month, count(*) AS line_count, count(*) FILTER (WHERE f.is_cancelled = 1) AS cancelled_lines,
       {_money('sum(f.gross_amount) FILTER (WHERE f.is_cancelled = 0)')} AS gross_revenue,
       {_money('sum(f.gross_amount) FILTER (WHERE f.is_cancelled = 1)')} AS cancelled_amount,
       {_money('sum(f.gross_amount)')} AS net_amount
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY d.year, d.month
"""

DAILY_SALES_SQL = STAR_CTES + f"""
SELECT d.sale_date, count(f.sale_key) AS line_count, count(DISTINCT f.invoice_no) AS invoice_count,
       {_money('sum(f.gross_amount)')} AS total_amount
FROM dim_date d LEFT JOIN fact_sales f USING (date_key) GROUP BY d.sale_date
"""

SALES_BY_WEEKDAY_SQL = STAR_CTES + f"""
SELECT d.day_name, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS total_amount
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY d.day_name
"""

SALES_BY_HOUR_SQL = STAR_CTES + f"""
SELECT t.hour, t.day_part, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS total_amount
FROM fact_sales f JOIN dim_time t USING (time_key) GROUP BY t.hour, t.day_part
"""

REGION_MONTHLY_REVENUE_SQL = STAR_CTES + f"""
SELECT c.region, d.year, d.month, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
GROUP BY c.region, d.year, d.month
"""

ISO_WEEK_SALES_SQL = STAR_CTES + f"""
SELECT d.year, d.iso_week, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS total_amount
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY d.year, d.iso_week
"""

SALES_BY_WEEKDAY_DAY_PART_SQL = STAR_CTES + f"""
SELECT d.day_name, t.day_part, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS total_amount
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_time t USING (time_key)
GROUP BY d.day_name, t.day_part
"""

CUSTOMER_SUMMARY_SQL = STAR_CTES + f"""
SELECT c.customer_id, c.customer_type, c.country, c.region, count(f.sale_key) AS line_count,
       count(DISTINCT f.invoice_no) AS invoice_count,
       count(*) FILTER (WHERE f.is_cancelled = 1) AS cancelled_lines,
       {_money('sum(f.gross_amount) FILTER (WHERE f.is_cancelled = 0)')} AS revenue,
       min(d.sale_date) AS first_sale_date, max(d.sale_date) AS last_sale_date
FROM dim_customer c LEFT JOIN fact_sales f USING (customer_key) LEFT JOIN dim_date d USING (date_key)
GROUP BY c.customer_id, c.customer_type, c.country, c.region
"""

TOP_CUSTOMERS_SQL = STAR_CTES + f"""
SELECT c.customer_id, c.country, c.region, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key)
WHERE f.is_cancelled = 0 AND c.customer_id <> 0
GROUP BY c.customer_id, c.country, c.region ORDER BY revenue DESC NULLS LAST, c.customer_id LIMIT 10
"""

PRODUCT_CANCELLATIONS_SQL = STAR_CTES + f"""
SELECT p.stock_code, p.description, count(*) AS line_count,
       count(*) FILTER (WHERE f.is_cancelled = 1) AS cancelled_lines,
       {_money('sum(f.gross_amount) FILTER (WHERE f.is_cancelled = 1)')} AS cancelled_amount,
       CAST(count(*) FILTER (WHERE f.is_cancelled = 1) AS DOUBLE) / count(*) AS cancel_share
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY p.stock_code, p.description
"""

CUSTOMER_TYPE_SUMMARY_SQL = STAR_CTES + f"""
SELECT c.customer_type, count(DISTINCT c.customer_key) AS customers, count(*) AS line_count,
       count(*) FILTER (WHERE f.is_cancelled = 1) AS cancelled_lines,
       {_money('sum(f.gross_amount) FILTER (WHERE f.is_cancelled = 0)')} AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY c.customer_type
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = STAR_CTES + f"""
SELECT p.stock_code, p.description, CAST(sum(f.quantity) AS DECIMAL(38,3)) AS units, count(*) AS line_count,
       {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_product p USING (product_key) WHERE f.is_cancelled = 0
GROUP BY p.stock_code, p.description ORDER BY units DESC NULLS LAST, p.stock_code LIMIT 10
"""

SALES_BY_COUNTRY_SQL = STAR_CTES + f"""
SELECT c.country, min(c.region) AS region, count(DISTINCT c.customer_key) AS customers, count(*) AS line_count,
       {_money('sum(f.gross_amount)')} AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY c.country
"""

TOP_PRODUCTS_PER_REGION_SQL = STAR_CTES + f"""
SELECT region, rank, stock_code, line_count, revenue FROM (
  SELECT region, stock_code, line_count, revenue,
         CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST, stock_code) AS INTEGER)
           AS rank
  FROM (SELECT c.region, p.stock_code, count(*) AS line_count, {_money('sum(f.gross_amount)')} AS revenue
        FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
        WHERE f.is_cancelled = 0 GROUP BY c.region, p.stock_code))
WHERE rank <= 3
"""

RUN_METRICS_SQL = STAR_CTES + """
SELECT 'landing' AS stage, 'rows' AS metric, count(*) AS value FROM parsed
UNION ALL SELECT 'staging', 'undated_dropped', count(*) - count(invoice_ts) FROM parsed
UNION ALL SELECT 'staging', 'rows', count(*) FROM staged
UNION ALL SELECT 'enrich', 'cancelled_lines', count(*) FILTER (WHERE is_cancelled = 1) FROM enriched
UNION ALL SELECT 'enrich', 'customer_ids_filled', count(*) FILTER (WHERE id_filled) FROM enriched
UNION ALL SELECT 'dim_date', 'rows', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', 'rows', count(*) FROM dim_time
UNION ALL SELECT 'dim_product', 'rows', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', 'rows', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', 'rows', count(*) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'null_date_key', count(*) - count(date_key) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'null_time_key', count(*) - count(time_key) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'null_product_key', count(*) - count(product_key) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'null_customer_key', count(*) - count(customer_key) FROM fact_sales
"""

VALIDATION_SUITE_SQL = STAR_CTES + """
SELECT check_name, 'ok' AS status, row_count, CAST(NULL AS VARCHAR) AS error FROM (
  SELECT 1 AS o, 'table_counts' AS check_name, 5 AS row_count
  UNION ALL SELECT 2, 'null_foreign_keys', 1
  UNION ALL SELECT 3, 'measure_consistency', (SELECT least(count(*), 10) FROM fact_sales)
  UNION ALL SELECT 4, 'cancellation_summary', (SELECT count(DISTINCT is_cancelled) FROM fact_sales)
  UNION ALL SELECT 5, 'sales_by_region', (SELECT least(count(DISTINCT c.region), 10)
                                          FROM fact_sales f JOIN dim_customer c USING (customer_key))
  UNION ALL SELECT 6, 'sales_by_day_part', (SELECT count(DISTINCT t.day_part)
                                            FROM fact_sales f JOIN dim_time t USING (time_key))
  UNION ALL SELECT 7, 'top_products', (SELECT least(count(DISTINCT p.stock_code), 10)
                                       FROM fact_sales f JOIN dim_product p USING (product_key)
                                       WHERE f.is_cancelled = 0)
) ORDER BY o
"""
