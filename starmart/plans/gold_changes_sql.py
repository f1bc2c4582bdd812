"""DuckDB SQL stating what the jobs over stored gold tables return."""

from starmart.plans.analytics_sql import CUSTOMER_HISTORY_SCD2_SQL
from starmart.plans.warehouse_sql import SILVER_CTES, WAREHOUSE_CTES

FACT_CUSTOMER_VERSIONS_SQL = f"""WITH {SILVER_CTES},
versions AS (SELECT *, row_number() OVER (ORDER BY customer_id, version) AS key FROM ({CUSTOMER_HISTORY_SCD2_SQL}))
SELECT s.line_id, coalesce(v.key, 0)::INT AS CustomerVersionKey, v.country AS Country,
       s.quantity AS Quantity, s.price AS Price, s.quantity * s.price AS LineTotal
FROM silver s LEFT JOIN versions v ON s.customer_id = v.customer_id AND s.invoice_date >= v.valid_from
     AND (v.is_current OR s.invoice_date < v.valid_to)"""

_PRODUCTS = """SELECT stock_code, arg_min({{'d': description}}, line_id).d AS description, arg_min(price, line_id) AS price
FROM silver WHERE load_date {} DATE '2011-01-01' GROUP BY stock_code"""
PRODUCT_SNAPSHOT_CHANGES_SQL = f"""WITH {SILVER_CTES},
o AS (SELECT *, true AS here FROM ({_PRODUCTS.format("<")})), n AS (SELECT *, true AS here FROM ({_PRODUCTS.format(">=")}))
SELECT CASE WHEN o.here THEN o.stock_code ELSE n.stock_code END AS ProductID,
       CASE WHEN o.here IS NULL THEN 'inserted' WHEN n.here IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       o.description AS old_description, n.description AS new_description, o.price AS old_price, n.price AS new_price
FROM o FULL JOIN n ON o.stock_code IS NOT DISTINCT FROM n.stock_code
WHERE o.here IS NULL OR n.here IS NULL OR o.description IS DISTINCT FROM n.description OR o.price IS DISTINCT FROM n.price"""

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""WITH {SILVER_CTES}, {WAREHOUSE_CTES},
spelled AS (SELECT *, regexp_replace(trim(CustomerID, ' '), '\\.0$', '') AS same FROM dim_customer),
lines AS (SELECT CustomerKey, count(*) AS n FROM fact GROUP BY CustomerKey)
SELECT CustomerKey, CustomerID, CASE WHEN same IS NULL THEN CustomerKey ELSE min(CustomerKey) OVER (PARTITION BY same) END AS surviving_key,
       coalesce(n, 0) AS fact_lines
FROM spelled LEFT JOIN lines USING (CustomerKey)"""
