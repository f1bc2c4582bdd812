"""DuckDB SQL stating what the raw-line and lookup jobs return."""

from starmart.plans.warehouse_sql import (
    COERCE_NUMBER_SQL, NULLED_LINES_SQL, PARSE_TIMESTAMP_SQL, SILVER_CTES, WAREHOUSE_CTES,
)

_EIGHT = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
_PARSED = PARSE_TIMESTAMP_SQL.replace("{c}", "invoice_date")

PARSE_TIMESTAMP_QUERY_SQL = f"SELECT line_id, invoice_date, {_PARSED} AS parsed FROM invoice_lines"

COERCE_NUMERIC_SQL = (
    f"SELECT line_id, {COERCE_NUMBER_SQL.replace('{c}', 'quantity')} AS quantity, "
    f"{COERCE_NUMBER_SQL.replace('{c}', 'price')} AS price FROM invoice_lines"
)

DROP_BAD_TIMESTAMPS_SQL = f"""SELECT line_id, load_date, invoice, stock_code, parsed AS invoice_date
FROM (SELECT *, {_PARSED} AS parsed FROM invoice_lines) WHERE parsed IS NOT NULL"""

DROP_MISSING_KEY_SQL = f"""SELECT line_id, invoice FROM ({NULLED_LINES_SQL})
WHERE invoice IS NOT NULL AND invoice <> ''"""

DUPLICATE_KEY_COUNT_SQL = f"""SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup_key_rows
FROM (SELECT invoice, count(*) AS n FROM ({NULLED_LINES_SQL}) GROUP BY invoice)"""

DUPLICATE_ROW_COUNT_SQL = f"""SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS dup_rows
FROM (SELECT count(*) AS n FROM invoice_lines GROUP BY {_EIGHT})"""

DEDUP_EXACT_SQL = f"""SELECT line_id, load_date, {_EIGHT} FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY {_EIGHT} ORDER BY line_id) = 1"""

DEDUP_BY_KEY_SQL = f"""SELECT line_id, load_date, {_EIGHT} FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY line_id) = 1"""

FILTER_POSITIVE_MEASURES_SQL = f"""SELECT * FROM ({COERCE_NUMERIC_SQL}) WHERE quantity > 0 AND price > 0"""

PROJECT_RENAME_SQL = """SELECT line_id, customer_id AS CustomerID, country AS Country, stock_code AS ProductID,
       description AS Description, price AS Price FROM invoice_lines"""

DATE_PARTS_SQL = f"""SELECT line_id, year(p)::SMALLINT AS Year, month(p)::TINYINT AS Month, day(p)::TINYINT AS Day
FROM (SELECT line_id, {_PARSED} AS p FROM invoice_lines)"""

SURROGATE_KEY_SORTED_SQL = """SELECT stock_code, (row_number() OVER (ORDER BY stock_code NULLS FIRST))::INT AS code_key
FROM (SELECT DISTINCT stock_code FROM invoice_lines)"""

SURROGATE_KEY_FIRST_SEEN_SQL = """SELECT customer_id, first_line_id,
       (row_number() OVER (ORDER BY first_line_id))::INT AS customer_key
FROM (SELECT customer_id, min(line_id) AS first_line_id FROM invoice_lines GROUP BY customer_id)"""

LATE_ARRIVAL_REPORT_SQL = f"""SELECT load_date, count(*) AS lines, count(*) FILTER (WHERE lag > 1) AS late_lines,
       count(*) FILTER (WHERE lag < 0) AS future_lines, max(lag)::INT AS max_lag_days
FROM (SELECT load_date, (load_date - CAST({_PARSED} AS DATE)) AS lag FROM invoice_lines) GROUP BY load_date"""

LOAD_DATE_SCAN_SQL = f"""SELECT line_id, load_date, {_EIGHT} FROM invoice_lines
WHERE load_date = (SELECT max(load_date) FROM invoice_lines)"""

REJECTED_ROWS_LOG_SQL = f"""WITH {SILVER_CTES}
SELECT s.line_id, s.load_date,
       CASE WHEN s.invoice_date IS NULL THEN 'bad_date'
            WHEN s.invoice IS NULL OR s.invoice = '' THEN 'missing_key'
            WHEN d.line_id IS NULL THEN 'duplicate'
            ELSE 'invalid_measure' END AS reason
FROM staged s LEFT JOIN dedup d USING (line_id)
WHERE s.line_id NOT IN (SELECT line_id FROM silver)"""

DATE_KEY_LOOKUP_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT s.line_id, d.DateKey FROM silver s LEFT JOIN dim_date d ON d.InvoiceDate = CAST(s.invoice_date AS DATE)"""

UNKNOWN_MEMBER_FILL_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT s.line_id, coalesce(d.DateKey, 1)::INT AS DateKey
FROM silver s LEFT JOIN dim_date d ON d.InvoiceDate = CAST(s.invoice_date AS DATE)"""

CUSTOMER_KEY_LOOKUP_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT line_id, CustomerKey FROM fact"""

PRODUCT_KEY_LOOKUP_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT line_id, ProductKey, Price FROM fact"""

CHECK_UNIQUE_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT 'Dim_Date' AS table_name, 'DateKey' AS column_name,
       (SELECT count(*) FROM (SELECT DateKey FROM dim_date GROUP BY 1 HAVING count(*) > 1)) AS repeated_values
UNION ALL SELECT 'Dim_Date', 'InvoiceDate', (SELECT count(*) FROM (SELECT InvoiceDate FROM dim_date GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'Dim_Customer', 'CustomerKey', (SELECT count(*) FROM (SELECT CustomerKey FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'Dim_Customer', 'CustomerID', (SELECT count(*) FROM (SELECT CustomerID FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'Dim_Product', 'ProductKey', (SELECT count(*) FROM (SELECT ProductKey FROM dim_product GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'Dim_Product', 'ProductID', (SELECT count(*) FROM (SELECT ProductID FROM dim_product GROUP BY 1 HAVING count(*) > 1))"""

CHECK_MANY_TO_ONE_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT 'date' AS lookup, 'InvoiceDate' AS join_column,
       (SELECT count(*) FROM (SELECT InvoiceDate FROM dim_date GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'customer', 'CustomerID', (SELECT count(*) FROM (SELECT CustomerID FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'product', 'ProductID', (SELECT count(*) FROM (SELECT ProductID FROM dim_product GROUP BY 1 HAVING count(*) > 1))"""

CHECK_REFERENTIAL_INTEGRITY_SQL = f"""WITH {SILVER_CTES},
old_customers AS (SELECT DISTINCT customer_id FROM silver WHERE load_date < DATE '2011-01-01'),
old_products AS (SELECT DISTINCT stock_code FROM silver WHERE load_date < DATE '2011-01-01'),
flags AS (
  SELECT s.line_id,
         EXISTS (SELECT 1 FROM old_customers o WHERE o.customer_id IS NOT DISTINCT FROM s.customer_id) AS has_customer,
         EXISTS (SELECT 1 FROM old_products o WHERE o.stock_code IS NOT DISTINCT FROM s.stock_code) AS has_product
  FROM silver s WHERE s.load_date >= DATE '2011-01-01')
SELECT line_id, CASE WHEN NOT has_customer THEN 'CustomerKey' ELSE 'ProductKey' END AS missing_key
FROM flags WHERE NOT has_customer OR NOT has_product"""

REPAIR_INVOICE_DATES_SQL = f"""WITH lines AS (
  SELECT line_id, load_date, invoice, {_PARSED} AS parsed FROM invoice_lines),
named AS (SELECT l.* FROM lines l JOIN ({NULLED_LINES_SQL}) n USING (line_id) WHERE trim(n.invoice) <> ''),
times AS (SELECT load_date, invoice, parsed AS repaired, count(*) AS n, sum(count(*)) OVER (PARTITION BY load_date, invoice) AS readable
  FROM named WHERE parsed IS NOT NULL GROUP BY load_date, invoice, parsed)
SELECT line_id, parsed, repaired FROM named JOIN times USING (load_date, invoice)
WHERE 2 * n > readable AND parsed IS DISTINCT FROM repaired"""

DATE_SPINE_SQL = f"""WITH {SILVER_CTES},
years AS (SELECT make_date(min(year(invoice_date)), 1, 1) AS first, make_date(max(year(invoice_date)), 12, 31) AS last FROM silver),
days AS (SELECT unnest(generate_series(first - INTERVAL 1 DAY, last, INTERVAL 1 DAY))::DATE AS InvoiceDate FROM years)
SELECT (row_number() OVER (ORDER BY InvoiceDate))::INT AS DateKey, InvoiceDate, year(InvoiceDate)::SMALLINT AS Year,
       month(InvoiceDate)::TINYINT AS Month, day(InvoiceDate)::TINYINT AS Day FROM days"""
