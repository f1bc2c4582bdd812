"""DuckDB SQL stating what the gold jobs return."""

from starmart.plans.warehouse_sql import SILVER_CTES, WAREHOUSE_CTES

CREATE_EMPTY_TABLES_SQL = """SELECT DISTINCT table_name, ordinal, column_name,
       CASE type_name WHEN 'int32' THEN 'int' WHEN 'int16' THEN 'smallint' WHEN 'int8' THEN 'tinyint'
            WHEN 'float64' THEN 'double' WHEN 'string' THEN 'string' WHEN 'timestamp[s]' THEN 'timestamp_ntz' END
       AS spark_type
FROM schema_spec"""

GOLD_TABLE_COUNTS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT 'Dim_Date' AS table_name, (SELECT count(*) FROM dim_date) AS rows
UNION ALL SELECT 'Dim_Customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'Dim_Product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'Fact_Invoice', (SELECT count(*) FROM fact)"""

GOLD_OVERWRITE_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES}
SELECT 'Dim_Product' AS table_name, count(*) AS rows FROM dim_product"""

FACT_DAY_REPLACE_SQL = f"WITH {SILVER_CTES} SELECT load_date, count(*) AS rows FROM silver GROUP BY load_date"

# Columns the warehouse builds, with their Spark types.
BUILT_COLUMNS_SQL = """SELECT * FROM (VALUES
  ('Dim_Date', 'DateKey', 'int'), ('Dim_Date', 'InvoiceDate', 'date'), ('Dim_Date', 'Year', 'smallint'),
  ('Dim_Date', 'Month', 'tinyint'), ('Dim_Date', 'Day', 'tinyint'),
  ('Dim_Customer', 'CustomerKey', 'int'), ('Dim_Customer', 'CustomerID', 'string'),
  ('Dim_Customer', 'CustomerName', 'string'), ('Dim_Customer', 'Country', 'string'),
  ('Dim_Product', 'ProductKey', 'int'), ('Dim_Product', 'ProductID', 'string'),
  ('Dim_Product', 'Description', 'string'), ('Dim_Product', 'Price', 'double'),
  ('Fact_Invoice', 'line_id', 'bigint'), ('Fact_Invoice', 'DateKey', 'int'), ('Fact_Invoice', 'CustomerKey', 'int'),
  ('Fact_Invoice', 'ProductKey', 'int'), ('Fact_Invoice', 'Quantity', 'double'), ('Fact_Invoice', 'Price', 'double'),
  ('Fact_Invoice', 'LineTotal', 'double')) AS t(table_name, column_name, built_type)"""

GOLD_SCHEMA_CONFORMANCE_SQL = f"""WITH declared AS (
  SELECT DISTINCT table_name, column_name, spark_type AS declared_type FROM ({CREATE_EMPTY_TABLES_SQL})),
built AS ({BUILT_COLUMNS_SQL})
SELECT table_name, column_name, declared_type, built_type,
       CASE WHEN built_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra'
            WHEN declared_type = built_type THEN 'ok' ELSE 'type' END AS status
FROM declared FULL OUTER JOIN built USING (table_name, column_name)"""
