"""DuckDB SQL that states what the warehouse jobs return, used as an
independent check of the Spark jobs over the same source tables.

The statements read the source tables as views named ``invoice_lines``,
``csv_lines`` and ``schema_spec``.
"""

from starmart.functions.text import NA_TOKENS, SOURCE_COLUMNS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

_SLASH = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?"
_ISO = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

# Sale-time text to timestamp: month-first slash forms, day-first when the
# first field exceeds 12, or ISO; anything else null.
PARSE_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '" + _SLASH + "') THEN coalesce("
    "try_strptime(trim({c}), '%m/%d/%Y %H:%M:%S'), try_strptime(trim({c}), '%m/%d/%Y %H:%M'), "
    "try_strptime(trim({c}), '%d/%m/%Y %H:%M:%S'), try_strptime(trim({c}), '%d/%m/%Y %H:%M')) "
    "WHEN regexp_full_match(trim({c}), '" + _ISO + "') THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') END"
)

# Measure text to a finite double, else null.
COERCE_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '" + _NUMBER + "') "
    "AND isfinite(try_cast(trim({c}) AS DOUBLE)) THEN try_cast(trim({c}) AS DOUBLE) END"
)

NULLED_LINES_SQL = "SELECT line_id, load_date, " + ", ".join(
    f"CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END AS {c}" for c in SOURCE_COLUMNS
) + " FROM invoice_lines"

# Common table expressions ending in ``silver``: the cleaning rules per load date.
SILVER_CTES = f"""
nulled AS ({NULLED_LINES_SQL}),
staged AS (SELECT * REPLACE ({PARSE_TIMESTAMP_SQL.replace('{c}', 'invoice_date')} AS invoice_date) FROM nulled),
kept AS (SELECT * FROM staged WHERE invoice_date IS NOT NULL AND invoice IS NOT NULL AND invoice <> ''),
dedup AS (
  SELECT load_date, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         min(line_id) AS line_id, count(*) AS copies
  FROM kept GROUP BY ALL),
typed AS (SELECT * REPLACE ({COERCE_NUMBER_SQL.replace('{c}', 'quantity')} AS quantity,
                           {COERCE_NUMBER_SQL.replace('{c}', 'price')} AS price) FROM dedup),
silver AS (
  SELECT line_id, load_date, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM typed WHERE quantity > 0 AND price > 0)
"""

# Common table expressions for the star schema over ``silver``.
WAREHOUSE_CTES = """
calendar AS (
  SELECT 1 AS DateKey, DATE '1999-01-01' AS InvoiceDate
  UNION ALL
  SELECT (row_number() OVER (ORDER BY d) + 1)::INT, d
  FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS d)),
dim_date AS (
  SELECT DateKey::INT AS DateKey, InvoiceDate, year(InvoiceDate)::SMALLINT AS Year,
         month(InvoiceDate)::TINYINT AS Month, day(InvoiceDate)::TINYINT AS Day FROM calendar),
dim_customer AS (
  SELECT (row_number() OVER (ORDER BY first_seen))::INT AS CustomerKey, customer_id AS CustomerID,
         NULL::VARCHAR AS CustomerName, Country
  FROM (SELECT customer_id, min(line_id) AS first_seen, arg_min_null(country, line_id) AS Country
        FROM silver GROUP BY customer_id)),
dim_product AS (
  SELECT (row_number() OVER (ORDER BY first_seen))::INT AS ProductKey, stock_code AS ProductID, Description, Price
  FROM (SELECT stock_code, min(line_id) AS first_seen, arg_min_null(description, line_id) AS Description,
               arg_min_null(price, line_id) AS Price FROM silver GROUP BY stock_code)),
fact AS (
  SELECT s.line_id, coalesce(d.DateKey, 1)::INT AS DateKey, c.CustomerKey, p.ProductKey,
         s.quantity AS Quantity, s.price AS Price, s.quantity * s.price AS LineTotal
  FROM silver s
  LEFT JOIN dim_date d ON d.InvoiceDate = CAST(s.invoice_date AS DATE)
  LEFT JOIN dim_customer c ON c.CustomerID IS NOT DISTINCT FROM s.customer_id
  LEFT JOIN dim_product p ON p.ProductID IS NOT DISTINCT FROM s.stock_code)
"""

_REVENUE = "sum(CAST(f.Quantity AS DECIMAL(18,4)) * CAST(f.Price AS DECIMAL(18,4)))::DOUBLE"

SILVER_INVOICES_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"

BEST_SELLERS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT (row_number() OVER (ORDER BY TotalUnitsSold DESC, ProductID))::INT AS rank, ProductID, Description, TotalUnitsSold
FROM (SELECT p.ProductID, p.Description, sum(CAST(f.Quantity AS DECIMAL(18,4)))::DOUBLE AS TotalUnitsSold
      FROM fact f JOIN dim_product p USING (ProductKey) GROUP BY ALL)
ORDER BY rank LIMIT 10"""

TOP_REVENUE_MONTHS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT (row_number() OVER (ORDER BY TotalRevenue DESC, Year, Month))::INT AS rank, Year, Month, TotalRevenue
FROM (SELECT d.Year, d.Month, {_REVENUE} AS TotalRevenue FROM fact f JOIN dim_date d USING (DateKey) GROUP BY ALL)
ORDER BY rank LIMIT 3"""

MONTH_REVENUE_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT d.Year, {_REVENUE} AS DecemberRevenue FROM fact f JOIN dim_date d USING (DateKey)
WHERE d.Month = 12 AND d.Year = 2009 GROUP BY d.Year ORDER BY d.Year"""

FILTER_PERIOD_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT f.line_id, f.DateKey FROM fact f JOIN dim_date d USING (DateKey) WHERE d.Year = 2010 AND d.Month = 12"""

GROUPED_SUM_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT d.Year, d.Month, {_REVENUE} AS revenue, sum(CAST(f.Quantity AS DECIMAL(18,4)))::DOUBLE AS units,
       count(*) AS lines
FROM fact f JOIN dim_date d USING (DateKey) GROUP BY ALL"""

SORT_ROWS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT (row_number() OVER (ORDER BY Year, Month))::INT AS position, Year, Month, revenue
FROM (SELECT d.Year, d.Month, {_REVENUE} AS revenue FROM fact f JOIN dim_date d USING (DateKey) GROUP BY ALL)"""

TOP_CUSTOMERS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT (row_number() OVER (ORDER BY revenue DESC, CustomerID))::INT AS rank, CustomerID, revenue
FROM (SELECT c.CustomerID, {_REVENUE} AS revenue FROM fact f JOIN dim_customer c USING (CustomerKey)
      WHERE c.CustomerID IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 5"""

STAR_JOIN_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT f.line_id, f.ProductKey, p.ProductID, p.Description, f.Quantity, f.LineTotal
FROM fact f JOIN dim_product p USING (ProductKey)"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT d.Year, d.Month, c.Country, {_REVENUE} AS revenue, count(*) AS lines
FROM fact f JOIN dim_date d USING (DateKey) JOIN dim_customer c USING (CustomerKey) GROUP BY ALL"""

REVENUE_ROLLUP_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT CASE grouping(d.Year, d.Month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       d.Year, d.Month, {_REVENUE} AS revenue
FROM fact f JOIN dim_date d USING (DateKey) GROUP BY ROLLUP (d.Year, d.Month)"""

INVOICE_TOTALS_SQL = f"""WITH {SILVER_CTES}
SELECT invoice, arg_min_null(customer_id, line_id) AS customer_id, min(invoice_date) AS invoice_time,
       count(*) AS lines, sum(CAST(quantity AS DECIMAL(18,4)))::DOUBLE AS units,
       sum(CAST(quantity AS DECIMAL(18,4)) * CAST(price AS DECIMAL(18,4)))::DOUBLE AS total
FROM silver GROUP BY invoice"""

LINE_TOTAL_SQL = f"WITH {SILVER_CTES} SELECT line_id, quantity * price AS LineTotal FROM silver"

DIM_CUSTOMER_SQL = f"WITH {SILVER_CTES}, {WAREHOUSE_CTES} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {SILVER_CTES}, {WAREHOUSE_CTES} SELECT * FROM dim_product"
DIM_DATE_SQL = f"WITH {WAREHOUSE_CTES.split('dim_customer AS')[0].rstrip().rstrip(',')} SELECT * FROM dim_date"
FACT_INVOICE_SQL = f"WITH {SILVER_CTES}, {WAREHOUSE_CTES} SELECT * FROM fact"

QUALITY_COUNTS_SQL = f"""WITH {SILVER_CTES},
arrival AS (
  SELECT load_date, count(*) AS rows_in, count(*) FILTER (WHERE invoice_date IS NULL) AS bad_dates,
         count(*) FILTER (WHERE invoice_date IS NOT NULL AND (invoice IS NULL OR invoice = '')) AS missing_keys
  FROM staged GROUP BY load_date),
per_invoice AS (SELECT load_date, invoice, count(*) AS n FROM kept GROUP BY ALL),
keys AS (SELECT load_date, sum(n) FILTER (WHERE n > 1) AS dup_key_rows FROM per_invoice GROUP BY load_date),
dups AS (
  SELECT load_date, sum(copies) FILTER (WHERE copies > 1) AS dup_rows, count(*) AS rows_after_dedup,
         count(*) FILTER (WHERE NOT (coalesce(quantity > 0, false) AND coalesce(price > 0, false))) AS invalid_measures
  FROM typed GROUP BY load_date)
SELECT a.load_date, a.rows_in, a.bad_dates, a.missing_keys, coalesce(k.dup_key_rows, 0)::BIGINT AS dup_key_rows,
       coalesce(d.dup_rows, 0)::BIGINT AS dup_rows, coalesce(d.rows_after_dedup, 0) AS rows_after_dedup,
       coalesce(d.invalid_measures, 0) AS invalid_measures,
       (coalesce(d.rows_after_dedup, 0) - coalesce(d.invalid_measures, 0)) AS rows_out
FROM arrival a LEFT JOIN keys k USING (load_date) LEFT JOIN dups d USING (load_date)"""
