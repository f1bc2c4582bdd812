"""DuckDB SQL stating what the analytics jobs return."""

from starmart.plans.warehouse_sql import DIM_PRODUCT_SQL, SILVER_CTES

_VALUE = "CAST(quantity AS DECIMAL(18,4)) * CAST(price AS DECIMAL(18,4))"
_NAMED = """named AS (SELECT * FROM silver WHERE customer_id IS NOT NULL
  AND CAST(invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2025-01-01')"""

CUSTOMER_RFM_SQL = f"""WITH {SILVER_CTES}
SELECT customer_id, max(invoice_date) AS last_purchase,
       (DATE '2011-12-10' - CAST(max(invoice_date) AS DATE))::INT AS recency_days,
       count(DISTINCT invoice) AS frequency, sum({_VALUE})::DOUBLE AS monetary
FROM silver WHERE customer_id IS NOT NULL AND CAST(invoice_date AS DATE) >= DATE '2000-01-01'
  AND CAST(invoice_date AS DATE) < DATE '2011-12-10'
GROUP BY customer_id"""

COHORT_RETENTION_SQL = f"""WITH {SILVER_CTES}, {_NAMED},
active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM named),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT cohort_month, ((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month))::INT AS month_offset,
       count(*) AS customers
FROM active JOIN cohorts USING (customer_id) GROUP BY ALL"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {SILVER_CTES}, {_NAMED},
active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM named),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_customers, count(*) AS active_customers
FROM active JOIN firsts USING (customer_id) GROUP BY month"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""WITH {SILVER_CTES},
daily AS (SELECT CAST(invoice_date AS DATE) AS day, sum({_VALUE}) AS rev FROM silver
          WHERE CAST(invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' GROUP BY 1)
SELECT day, rev::DOUBLE AS revenue,
       (sum(rev) OVER (PARTITION BY year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS ytd_revenue,
       (sum(rev) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::DOUBLE / 7 AS avg_7d
FROM daily"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""WITH {SILVER_CTES},
per_code AS (SELECT country, stock_code, sum(CAST(quantity AS DECIMAL(18,4)))::DOUBLE AS units
             FROM silver WHERE country IS NOT NULL GROUP BY ALL)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY units DESC, stock_code NULLS FIRST))::INT AS rank, stock_code, units
FROM per_code QUALIFY rank <= 3"""

RETURNS_BY_PRODUCT_SQL = f"""WITH {SILVER_CTES},
flagged AS (SELECT stock_code, quantity,
                   coalesce(quantity > 0 AND price > 0, false) AS sold,
                   coalesce(starts_with(invoice, 'C') AND quantity < 0 AND price > 0, false) AS returned
            FROM typed),
per_code AS (SELECT stock_code, count(*) FILTER (WHERE sold) AS n_sold, count(*) FILTER (WHERE returned) AS n_ret,
                    sum(CAST(quantity AS DECIMAL(18,4))) FILTER (WHERE sold) AS s,
                    sum(abs(CAST(quantity AS DECIMAL(18,4)))) FILTER (WHERE returned) AS r
             FROM flagged GROUP BY stock_code)
SELECT stock_code, coalesce(s::DOUBLE, 0) AS sold_units, coalesce(r::DOUBLE, 0) AS returned_units,
       CASE WHEN coalesce(s, 0) <> 0 THEN coalesce(r::DOUBLE, 0) / s::DOUBLE END AS return_rate
FROM per_code WHERE n_sold > 0 OR n_ret > 0"""

PRODUCT_ATTRIBUTE_DRIFT_SQL = f"""WITH {SILVER_CTES}
SELECT stock_code, count(DISTINCT description) AS descriptions, count(DISTINCT price) AS prices,
       arg_min(description, line_id) FILTER (WHERE description IS NOT NULL) AS first_description,
       arg_max(description, line_id) FILTER (WHERE description IS NOT NULL) AS last_description
FROM silver GROUP BY stock_code"""

CUSTOMER_COUNTRY_CHANGES_SQL = f"""WITH {SILVER_CTES},
ordered AS (SELECT customer_id, line_id, country,
                   lag(country) OVER (PARTITION BY customer_id ORDER BY line_id) AS previous_country,
                   row_number() OVER (PARTITION BY customer_id ORDER BY line_id) AS rn
            FROM silver WHERE customer_id IS NOT NULL)
SELECT customer_id, line_id, previous_country, country FROM ordered
WHERE rn > 1 AND country IS DISTINCT FROM previous_country"""

CUSTOMER_HISTORY_SCD2_SQL = f"""WITH {SILVER_CTES}, {_NAMED},
ordered AS (SELECT customer_id, invoice_date, line_id, country,
                   lag(country) OVER w AS prev, row_number() OVER w AS rn
            FROM named WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, line_id)),
starts AS (SELECT * FROM ordered WHERE rn = 1 OR country IS DISTINCT FROM prev)
SELECT customer_id, (row_number() OVER w)::INT AS version, country, invoice_date AS valid_from,
       lead(invoice_date) OVER w AS valid_to, lead(invoice_date) OVER w IS NULL AND lead(line_id) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, line_id)"""

BASKET_PAIR_COUNTS_SQL = f"""WITH {SILVER_CTES},
b AS (SELECT DISTINCT invoice, stock_code FROM silver),
n AS (SELECT count(DISTINCT invoice) AS n FROM b)
SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS invoices, count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.invoice = y.invoice AND x.stock_code < y.stock_code, n
GROUP BY 1, 2 HAVING count(*) / any_value(n.n) >= 0.01"""

INVOICE_LINE_VALUE_SQL = _VALUE


PRODUCT_ABC_CLASSES_SQL = f"""WITH {SILVER_CTES},
sums AS (SELECT stock_code, sum({_VALUE}) AS revenue FROM silver GROUP BY stock_code),
summed AS (SELECT stock_code, revenue, row_number() OVER w AS rank, sum(revenue) OVER w AS upto, sum(revenue) OVER () AS whole
           FROM sums WINDOW w AS (ORDER BY revenue DESC, stock_code NULLS FIRST ROWS UNBOUNDED PRECEDING))
SELECT stock_code, round(revenue, 4)::DOUBLE AS revenue, rank::INT AS rank, upto::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (upto - revenue)::DOUBLE / whole::DOUBLE < 0.8 THEN 'A'
            WHEN (upto - revenue)::DOUBLE / whole::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM summed"""

SIMILAR_PRODUCTS_SQL = f"""WITH products AS (
  SELECT ProductID AS code, list_distinct(list_filter(string_split(lower(Description), ' '), lambda w: w <> '')) AS words
  FROM ({DIM_PRODUCT_SQL}) WHERE ProductID IS NOT NULL AND Description IS NOT NULL),
pairs AS (SELECT a.code AS code_a, b.code AS code_b, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS sizes
  FROM products a JOIN products b ON a.code < b.code AND len(a.words) > 0 AND len(b.words) > 0)
SELECT code_a, code_b, shared / (sizes - shared) AS similarity FROM pairs WHERE shared / (sizes - shared) >= 0.75"""

CUSTOMERS_BY_LEVEL_SQL = f"""WITH {SILVER_CTES},
named AS (SELECT date_trunc('month', invoice_date)::DATE AS month, country, stock_code, customer_id FROM silver WHERE customer_id IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(stock_code) = 0 THEN 'stock_code' END) AS grouped_by,
       month, country, stock_code, count(DISTINCT customer_id)::DOUBLE AS approx_customers
FROM named GROUP BY CUBE (month, country, stock_code)"""
