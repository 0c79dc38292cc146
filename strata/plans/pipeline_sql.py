"""DuckDB statements that state what the pipeline jobs in ``pipeline.py`` return.

Each constant states, over the raw tables registered as views under their own
names, what the matching job returns.  The test suite runs both and compares
them; the SQL is never used by the jobs themselves.  DuckDB's ascending sort
puts NULLs last, so every ORDER BY states its NULL order.
"""

# Bronze to diamond as common table expressions shared by the statements below.
LAYERS_CTE_SQL = r"""
WITH prof AS (
  SELECT customer_id, customer_name,
    CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN 'Unknown' ELSE email END AS email,
    CASE WHEN lower(country) IN ('taiwan', 'tw') THEN 'Taiwan'
         WHEN lower(country) IN ('japan', 'jp') THEN 'Japan'
         WHEN lower(country) IN ('united states', 'us', 'usa') THEN 'United States'
         ELSE 'Unknown' END AS country,
    CASE WHEN regexp_full_match(created_ts, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(created_ts, '%Y/%m/%d %H:%M') END AS created_ts
  FROM raw_customer_profile
),
dim AS (
  SELECT customer_id, customer_name, email, country, created_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_ts DESC NULLS LAST,
      customer_name ASC NULLS FIRST, email ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
    FROM prof) WHERE rn = 1
),
dated AS (
  SELECT *, CAST(COALESCE(
    CASE WHEN regexp_full_match(order_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_dt, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(order_dt, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_dt, '%Y/%m/%d') END,
    CASE WHEN regexp_full_match(order_dt, '[0-9]{8}') THEN try_strptime(order_dt, '%Y%m%d') END) AS DATE) AS order_date,
    COALESCE(amount > 0 OR isnan(amount), false) AS kept
  FROM raw_order_transactions
),
fct AS (SELECT order_id, customer_id, amount, status, order_date FROM dated WHERE kept),
ext AS (
  SELECT f.order_id, f.customer_id, f.amount, f.status, f.order_date, d.customer_name, d.email, d.country
  FROM fct f LEFT JOIN dim d ON f.customer_id = d.customer_id
),
gold AS (
  SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month, country, customer_id,
    customer_name, COUNT(order_id) AS total_order_count, SUM(amount) AS total_order_amount
  FROM ext GROUP BY ALL
),
sem AS (
  SELECT customer_id, customer_name, country, order_month, total_order_count, total_order_amount,
    round(total_order_amount / NULLIF(total_order_count, 0), 2) AS avg_order_value
  FROM gold
),
regional AS (
  SELECT country, order_month, CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
    round(SUM(total_order_amount), 2) AS total_order_amount,
    round(SUM(total_order_amount) / NULLIF(SUM(total_order_count), 0), 2) AS aov
  FROM gold GROUP BY ALL
)
"""

DIM_CUSTOMERS_SQL = LAYERS_CTE_SQL + "SELECT * FROM dim"
FCT_ORDERS_SQL = LAYERS_CTE_SQL + "SELECT * FROM fct"
FCT_ORDERS_EXTENDED_SQL = LAYERS_CTE_SQL + "SELECT * FROM ext"
AGG_CUSTOMER_MONTHLY_STATS_SQL = LAYERS_CTE_SQL + "SELECT * FROM gold"
SEM_CUSTOMER_TRANSACTION_SUMMARY_SQL = LAYERS_CTE_SQL + "SELECT * FROM sem"
SEM_REGIONAL_MONTHLY_AOV_SQL = LAYERS_CTE_SQL + "SELECT * FROM regional"

VALID_AMOUNT_RULE_METRICS_SQL = LAYERS_CTE_SQL + """
SELECT 'valid_amount' AS rule, COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE kept) AS kept_rows,
  COUNT(*) FILTER (WHERE NOT kept) AS dropped_rows
FROM dated"""

UNPARSED_ORDER_DATES_SQL = LAYERS_CTE_SQL + """
SELECT order_id, customer_id, amount, status, order_dt, loaded_at FROM dated
WHERE kept AND order_date IS NULL"""

ORPHAN_ORDERS_SQL = LAYERS_CTE_SQL + """
SELECT * FROM fct f WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = f.customer_id)"""

REPEATED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS row_count,
  COUNT(DISTINCT (customer_id, amount, status, order_dt)) = 1 AS identical,
  MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM raw_order_transactions WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) >= 2"""

REPEATED_CUSTOMER_PROFILES_SQL = r"""
WITH d AS (
  SELECT customer_id, customer_name, email, country, created_ts, COUNT(*) AS n,
    CASE WHEN regexp_full_match(created_ts, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(created_ts, '%Y/%m/%d %H:%M') END AS ts
  FROM raw_customer_profile WHERE customer_id IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT customer_id, SUM(n) AS row_count, COUNT(*) AS distinct_rows, MAX(ts) AS newest
  FROM d GROUP BY customer_id HAVING SUM(n) >= 2
)
SELECT c.customer_id, CAST(c.row_count AS BIGINT) AS row_count, c.distinct_rows,
  c.newest AS newest_created_ts,
  CASE WHEN c.newest IS NULL THEN c.distinct_rows >= 2
       ELSE (SELECT COUNT(*) FROM d WHERE d.customer_id = c.customer_id AND d.ts = c.newest) >= 2
  END AS newest_tied
FROM c"""

COUNTRY_SPELLING_MAP_SQL = """
SELECT country AS raw_country,
  CASE WHEN lower(country) IN ('taiwan', 'tw') THEN 'Taiwan'
       WHEN lower(country) IN ('japan', 'jp') THEN 'Japan'
       WHEN lower(country) IN ('united states', 'us', 'usa') THEN 'United States'
       ELSE 'Unknown' END AS country,
  COUNT(*) AS profile_rows
FROM raw_customer_profile GROUP BY raw_country"""

DATA_QUALITY_SUMMARY_SQL = LAYERS_CTE_SQL + """,
pt AS (SELECT COUNT(*) AS total FROM raw_customer_profile),
ot AS (SELECT COUNT(*) AS total FROM raw_order_transactions)
SELECT 'raw_customer_profile' AS table_name, 'null_customer_id' AS check_name,
  (SELECT COUNT(*) FROM prof WHERE customer_id IS NULL) AS failing_rows, (SELECT total FROM pt) AS total_rows
UNION ALL SELECT 'raw_customer_profile', 'unparsed_created_ts',
  (SELECT COUNT(*) FROM prof WHERE created_ts IS NULL), (SELECT total FROM pt)
UNION ALL SELECT 'raw_customer_profile', 'unknown_email',
  (SELECT COUNT(*) FROM prof WHERE email = 'Unknown'), (SELECT total FROM pt)
UNION ALL SELECT 'raw_customer_profile', 'unknown_country',
  (SELECT COUNT(*) FROM prof WHERE country = 'Unknown'), (SELECT total FROM pt)
UNION ALL SELECT 'raw_customer_profile', 'repeated_row',
  (SELECT total FROM pt) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_customer_profile)), (SELECT total FROM pt)
UNION ALL SELECT 'raw_order_transactions', 'null_order_id',
  (SELECT COUNT(*) FROM dated WHERE order_id IS NULL), (SELECT total FROM ot)
UNION ALL SELECT 'raw_order_transactions', 'null_customer_id',
  (SELECT COUNT(*) FROM dated WHERE customer_id IS NULL), (SELECT total FROM ot)
UNION ALL SELECT 'raw_order_transactions', 'invalid_amount',
  (SELECT COUNT(*) FROM dated WHERE NOT kept), (SELECT total FROM ot)
UNION ALL SELECT 'raw_order_transactions', 'unparsed_order_dt',
  (SELECT COUNT(*) FROM dated WHERE order_date IS NULL), (SELECT total FROM ot)
UNION ALL SELECT 'raw_order_transactions', 'orphan_customer',
  (SELECT COUNT(*) FROM dated o WHERE customer_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = o.customer_id)), (SELECT total FROM ot)
UNION ALL SELECT 'raw_order_transactions', 'repeated_row',
  (SELECT total FROM ot) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_order_transactions)), (SELECT total FROM ot)"""

LATE_ORDER_ARRIVALS_SQL = LAYERS_CTE_SQL + """
SELECT order_month, months_late, COUNT(*) AS order_rows, SUM(amount) AS amount FROM (
  SELECT strftime(order_date, '%Y-%m') AS order_month, amount,
    CAST((year(loaded_at) * 12 + month(loaded_at)) - (year(order_date) * 12 + month(order_date)) AS INTEGER)
      AS months_late
  FROM dated WHERE kept AND order_date IS NOT NULL)
WHERE months_late >= 1 GROUP BY order_month, months_late"""

# Profile versions one per (customer, time), ties broken as the job does, then an as-of join.
AS_OF_CTE_SQL = LAYERS_CTE_SQL + """,
versions AS (
  SELECT customer_id, customer_name, email, country, created_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, created_ts ORDER BY customer_name DESC NULLS LAST,
      email DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM prof WHERE customer_id IS NOT NULL AND created_ts IS NOT NULL) WHERE rn = 1
),
arrived AS (
  SELECT o.order_id, o.customer_id, o.amount, o.status, o.order_date, o.loaded_at,
    v.customer_name, v.email, v.country
  FROM (SELECT * FROM dated WHERE kept) o
  ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND CAST(o.loaded_at AS TIMESTAMP) >= v.created_ts
)
"""

ORDERS_ENRICHED_AS_OF_ARRIVAL_SQL = AS_OF_CTE_SQL + "SELECT * FROM arrived"

CUSTOMER_COUNTRY_SPLITS_SQL = AS_OF_CTE_SQL + """
SELECT customer_id, CAST(COUNT(DISTINCT country) AS INTEGER) AS country_count, COUNT(*) AS order_rows,
  list_sort(list_distinct(list(country))) AS countries
FROM arrived WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(DISTINCT country) >= 2"""

REGIONAL_AOV_REFRESH_WAVES_SQL = AS_OF_CTE_SQL + """,
g AS (
  SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month, country, customer_id,
    customer_name, COUNT(order_id) AS c, SUM(amount) AS a
  FROM arrived GROUP BY ALL
)
SELECT country, order_month, CAST(SUM(c) AS BIGINT) AS total_order_count, round(SUM(a), 2) AS total_order_amount,
  round(SUM(a) / NULLIF(SUM(c), 0), 2) AS aov
FROM g GROUP BY ALL"""

_CUSTOMER_ROLLUP = """
SELECT customer_id, customer_name, country, {label} AS order_month,
  CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
  round(SUM(total_order_amount), 2) AS total_order_amount,
  round(SUM(total_order_amount) / NULLIF(SUM(total_order_count), 0), 2) AS avg_order_value
FROM sem WHERE {where}
GROUP BY customer_id, customer_name, country, {label}
ORDER BY total_order_amount DESC NULLS LAST, customer_id NULLS FIRST, customer_name NULLS FIRST,
  country NULLS FIRST, order_month NULLS FIRST"""

CUSTOMER_SUMMARY_BY_MONTH_SQL = LAYERS_CTE_SQL + _CUSTOMER_ROLLUP.format(
    label="strftime(order_month, '%Y-%m')",
    where="customer_id IN ('C00000000007', 'C00000000015') "
    "AND strftime(order_month, '%Y-%m') IN ('2025-01', '2025-02', '2025-03')",
)
CUSTOMER_SUMMARY_ALL_TIME_SQL = LAYERS_CTE_SQL + _CUSTOMER_ROLLUP.format(label="'ALL'", where="true")
CUSTOMER_ALL_TIME_BY_ID_SQL = LAYERS_CTE_SQL + _CUSTOMER_ROLLUP.format(
    label="'ALL'", where="customer_id IN ('C00000000007')"
)
CUSTOMERS_BY_SPEND_IN_MONTH_SQL = LAYERS_CTE_SQL + _CUSTOMER_ROLLUP.format(
    label="strftime(order_month, '%Y-%m')", where="strftime(order_month, '%Y-%m') IN ('2025-03')"
)
NAMED_CUSTOMERS_COMPARED_SQL = LAYERS_CTE_SQL + _CUSTOMER_ROLLUP.format(
    label="'ALL'",
    where="customer_name IN (SELECT customer_name FROM dim "
    "WHERE customer_id IN ('C00000000007', 'C00000000015') AND customer_name IS NOT NULL)",
)

_REGIONAL_ROLLUP = """
SELECT country, strftime(order_month, '%Y-%m') AS order_month,
  CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
  round(SUM(total_order_amount), 2) AS total_order_amount,
  round(SUM(total_order_amount) / NULLIF(SUM(total_order_count), 0), 2) AS aov
FROM regional WHERE {where}
GROUP BY ALL ORDER BY country NULLS FIRST, order_month NULLS FIRST"""

REGIONAL_AOV_SQL = LAYERS_CTE_SQL + _REGIONAL_ROLLUP.format(
    where="country IN ('Taiwan', 'Japan') "
    "AND strftime(order_month, '%Y-%m') IN ('2025-01', '2025-02', '2025-03')"
)
REGIONAL_AOV_ALL_MONTHS_SQL = LAYERS_CTE_SQL + _REGIONAL_ROLLUP.format(where="true")

REGIONAL_AOV_QUARTER_TREND_SQL = LAYERS_CTE_SQL + """,
r AS (""" + _REGIONAL_ROLLUP.format(
    where="strftime(order_month, '%Y-%m') IN ('2025-04', '2025-05', '2025-06')"
) + """)
SELECT country AS series, CAST(strptime(order_month || '-01', '%Y-%m-%d') AS TIMESTAMP) AS month, aov AS value
FROM r WHERE country IS NOT NULL ORDER BY month, series"""

COUNTRY_WITH_HIGHEST_AOV_SQL = LAYERS_CTE_SQL + """
SELECT country, CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
  round(SUM(total_order_amount), 2) AS total_order_amount,
  round(SUM(total_order_amount) / NULLIF(SUM(total_order_count), 0), 2) AS aov
FROM regional WHERE country IS NOT NULL GROUP BY country
HAVING aov IS NOT NULL AND NOT isnan(aov)
ORDER BY aov DESC, country LIMIT 1"""

CUSTOMERS_OVER_THRESHOLD_SQL = LAYERS_CTE_SQL + """
SELECT customer_id, customer_name, country, CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
  round(SUM(total_order_amount), 2) AS total_order_amount
FROM sem WHERE year(order_month) = 2025 AND customer_id IS NOT NULL
GROUP BY ALL HAVING SUM(total_order_amount) > 5000 AND NOT isnan(SUM(total_order_amount))"""

SEMANTIC_METRIC_ROLLUP_SQL = LAYERS_CTE_SQL + """
SELECT country, CAST(SUM(total_order_count) AS BIGINT) AS total_order_count,
  SUM(total_order_amount) AS total_order_amount,
  round(SUM(total_order_amount) / NULLIF(SUM(total_order_count), 0), 2) AS avg_order_value
FROM sem WHERE year(order_month) = 2025 GROUP BY country"""

DECLARED_AVG_AOV_BY_COUNTRY_SQL = LAYERS_CTE_SQL + """
SELECT country, COUNT(*) AS rows, AVG(avg_order_value) AS avg_order_value FROM sem GROUP BY country"""

REGIONAL_AOV_MONTH_OVER_MONTH_SQL = LAYERS_CTE_SQL + """
SELECT c.country, strftime(c.order_month, '%Y-%m') AS order_month, c.total_order_count, c.total_order_amount,
  c.aov, p.aov AS prev_aov, round(c.aov - p.aov, 2) AS aov_change,
  round((c.total_order_amount - p.total_order_amount) / NULLIF(p.total_order_amount, 0) * 100, 2) AS revenue_change_pct
FROM regional c LEFT JOIN regional p
  ON c.country IS NOT DISTINCT FROM p.country AND p.order_month = c.order_month - INTERVAL 1 MONTH
WHERE c.order_month IS NOT NULL"""

ORDER_STATUS_MIX_BY_MONTH_SQL = LAYERS_CTE_SQL + """,
s AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month,
    CASE WHEN trim(status) IS NULL OR trim(status) = '' THEN 'unknown' ELSE lower(trim(status)) END AS status,
    COUNT(*) AS order_rows, SUM(amount) AS amount
  FROM fct GROUP BY ALL
)
SELECT order_month, status, order_rows, amount,
  round(order_rows / SUM(order_rows) OVER (PARTITION BY order_month), 6) AS share_of_month_rows
FROM s"""

CUSTOMER_ORDER_RECENCY_SQL = LAYERS_CTE_SQL + """
SELECT customer_id, MAX(customer_name) AS customer_name, MAX(country) AS country,
  MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
  CAST(COUNT(DISTINCT strftime(order_date, '%Y-%m')) AS INTEGER) AS active_months,
  COUNT(*) AS order_rows, SUM(amount) AS total_order_amount
FROM ext WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_PROFILE_HISTORY_SQL = LAYERS_CTE_SQL + """,
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, created_ts
      ORDER BY customer_name DESC NULLS LAST, email DESC NULLS LAST, country DESC) AS rn
    FROM prof) WHERE rn = 1
)
SELECT customer_id, customer_name, email, country, created_ts AS valid_from,
  lead(created_ts) OVER later AS valid_to, lead(created_ts) OVER later IS NULL AS is_current
FROM versions WINDOW later AS (PARTITION BY customer_id ORDER BY created_ts ASC NULLS FIRST)"""

CUSTOMER_RETENTION_COHORTS_SQL = LAYERS_CTE_SQL + """,
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m
  FROM fct WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
since AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM active),
size AS (SELECT cohort, COUNT(DISTINCT customer_id) AS customers FROM since GROUP BY cohort)
SELECT strftime(s.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', s.cohort, s.m) AS INT) AS months_since,
  customers AS cohort_customers, COUNT(*) AS active_customers, COUNT(*) / customers AS retention
FROM since s JOIN size USING (cohort) GROUP BY s.cohort, s.m, customers"""

# One row per order id, its newest version; rows without an id stay apart.
CURRENT_ORDERS_CTE_SQL = LAYERS_CTE_SQL + """,
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
      customer_id DESC NULLS LAST, status DESC NULLS LAST, order_dt DESC NULLS LAST) AS rn
    FROM dated)
  WHERE rn = 1 OR order_id IS NULL
),
current_orders AS (SELECT order_id, customer_id, amount, status, order_date, loaded_at FROM newest WHERE kept)
"""

CURRENT_ORDERS_SQL = CURRENT_ORDERS_CTE_SQL + "SELECT * FROM current_orders"

NET_REVENUE_SQL = CURRENT_ORDERS_CTE_SQL + """,
refunded AS (
  SELECT order_id, SUM(amount) AS refunded
  FROM (SELECT DISTINCT refund_id, order_id, amount FROM order_refunds WHERE amount > 0) GROUP BY order_id
)
SELECT customer_id, strftime(order_date, '%Y-%m') AS order_month, COUNT(order_id) AS total_order_count,
  round(SUM(amount), 2) AS total_order_amount, round(SUM(COALESCE(refunded, 0)), 2) AS refunded_amount,
  round(SUM(amount) - SUM(COALESCE(refunded, 0)), 2) AS net_amount
FROM current_orders LEFT JOIN refunded USING (order_id)
GROUP BY ALL"""

REVENUE_RESTATEMENT_SQL = CURRENT_ORDERS_CTE_SQL + """,
both_sides AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, 1 AS p, amount AS pa, 0 AS c, 0.0 AS ca FROM fct
  UNION ALL SELECT strftime(order_date, '%Y-%m'), 0, 0.0, 1, amount FROM current_orders
)
SELECT order_month, CAST(SUM(p) AS BIGINT) AS published_rows, SUM(pa) AS published_amount,
  CAST(SUM(c) AS BIGINT) AS current_rows, SUM(ca) AS current_amount
FROM both_sides GROUP BY order_month"""

SEMANTIC_MODEL_METRICS_SQL = LAYERS_CTE_SQL + ",\nmembers AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{dimension}' AS dimension, {member} AS member, '{metric}' AS metric, "
    f"{function}(CAST({metric} AS DOUBLE)) AS value FROM {rows} GROUP BY {member}"
    for table, rows, dimensions, average in (
        ("sem_customer_transaction_summary", "sem", ("customer_id", "customer_name", "country", "order_month"), "avg_order_value"),
        ("sem_regional_monthly_aov", "regional", ("country", "order_month"), "aov"),
    )
    for dimension in dimensions
    for member in ["strftime(order_month, '%Y-%m-%d')" if dimension == "order_month" else dimension]
    for metric, function in (("total_order_count", "sum"), ("total_order_amount", "sum"), (average, "avg"))
) + "\n)\nSELECT * FROM members"
