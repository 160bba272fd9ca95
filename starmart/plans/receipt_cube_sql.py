"""Reference SQL (DuckDB dialect) for the receipt cube queries."""

from starmart.plans.reports_sql import RECEIPT_STAR_CTES

_AVG = "avg(CAST(f.price AS DOUBLE))"

RECEIPT_CUBE_TOTALS_SQL = RECEIPT_STAR_CTES + f"""
SELECT CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.price) AS DECIMAL(16,2)) AS sum_price,
       {_AVG} AS avg_price, count(*) AS fact_rows
FROM fact_sales f
"""

RECEIPT_CUBE_BY_LEVELS_SQL = RECEIPT_STAR_CTES + f"""
SELECT d.year, d.month, s.branch, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.price) AS DECIMAL(16,2)) AS sum_price, {_AVG} AS avg_price, count(*) AS fact_rows
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY d.year, d.month, s.branch
"""

RECEIPT_CUBE_ROLLUP_SQL = RECEIPT_STAR_CTES + f"""
SELECT 'all' AS level, NULL::INTEGER AS year, NULL::INTEGER AS month, NULL::INTEGER AS day,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, {_AVG} AS avg_price
FROM fact_sales f
UNION ALL
SELECT CASE grouping(d.month, d.day) WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'day' END,
       d.year, d.month, d.day, CAST(sum(f.quantity) AS BIGINT), {_AVG}
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY GROUPING SETS ((d.year), (d.year, d.month), (d.year, d.month, d.day))
"""

_BUSIEST_BRANCH = """
    SELECT s.branch FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key
    GROUP BY s.branch ORDER BY count(*) DESC, s.branch LIMIT 1
"""

RECEIPT_CUBE_DRILL_DOWN_SQL = RECEIPT_STAR_CTES + f"""
SELECT s.branch, s.seller_name, CAST(sum(f.quantity) AS BIGINT) AS quantity, {_AVG} AS avg_price,
       count(f.seller_key) AS fact_rows
FROM dim_seller s LEFT JOIN fact_sales f ON f.seller_key = s.seller_key
WHERE s.branch = ({_BUSIEST_BRANCH})
GROUP BY s.branch, s.seller_name
"""

RECEIPT_CUBE_SLICE_SQL = RECEIPT_STAR_CTES + f"""
SELECT (SELECT min(branch) FROM dim_seller) AS branch, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       {_AVG} AS avg_price
FROM fact_sales f
WHERE f.seller_key IN (SELECT seller_key FROM dim_seller WHERE branch = (SELECT min(branch) FROM dim_seller))
"""

CUSTOMER_MEMBERS_QUANTITY_SQL = RECEIPT_STAR_CTES + """
SELECT 'all' AS member_type, NULL::BIGINT AS customer_no, CAST(sum(quantity) AS BIGINT) AS quantity FROM fact_sales
UNION ALL
SELECT 'customer', c.customer_no, CAST(sum(f.quantity) AS BIGINT)
FROM dim_customer c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key GROUP BY c.customer_no
UNION ALL
SELECT 'unknown', NULL, CAST(sum(quantity) AS BIGINT) FROM fact_sales WHERE customer_key IS NULL
"""

UNKNOWN_CUSTOMER_MEMBER_SQL = RECEIPT_STAR_CTES + """
SELECT c.city, f.customer_key IS NULL AS is_unknown, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.price) AS DECIMAL(16,2)) AS sum_price
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.city, f.customer_key IS NULL
"""

RECEIPT_CUBE_BY_ATTRIBUTE_SQL = RECEIPT_STAR_CTES + f"""
SELECT d.month, CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.price) AS DECIMAL(16,2)) AS sum_price,
       {_AVG} AS avg_price
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.month
"""

RECEIPT_CUBE_ARTICLE_HIERARCHY_SQL = RECEIPT_STAR_CTES + f"""
SELECT 'all' AS level, NULL::VARCHAR AS group_name, NULL::VARCHAR AS article_name,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, {_AVG} AS avg_price
FROM fact_sales f
UNION ALL
SELECT CASE grouping(a.article_name) WHEN 1 THEN 'group' ELSE 'article' END,
       g.group_name, a.article_name, CAST(sum(f.quantity) AS BIGINT), {_AVG}
FROM fact_sales f JOIN dim_article a ON f.article_key = a.article_key JOIN dim_group g ON f.group_key = g.group_key
GROUP BY GROUPING SETS ((g.group_name), (g.group_name, a.article_name))
"""

PREAGGREGATE_RECEIPT_CUBE_SQL = RECEIPT_STAR_CTES + """
SELECT d.sale_date, s.branch, s.seller_name, a.article_no, c.customer_no,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.price) AS DECIMAL(16,2)) AS price_sum,
       count(f.price) AS price_count, count(*) AS fact_rows
FROM fact_sales f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_seller s ON f.seller_key = s.seller_key
JOIN dim_article a ON f.article_key = a.article_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY d.sale_date, s.branch, s.seller_name, a.article_no, c.customer_no
"""

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_EXACT_SQL = RECEIPT_STAR_CTES + """
SELECT s.branch, d.year, d.month, CAST(count(DISTINCT f.customer_key) AS DOUBLE) AS customers, count(*) AS lines
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.branch, d.year, d.month
"""

RECEIPT_CUBE_PIVOT_SQL = RECEIPT_STAR_CTES + """,
x AS (
    SELECT d.year, d.month, g.group_code, s.branch, f.quantity, f.price
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_group g ON f.group_key = g.group_key
    JOIN dim_seller s ON f.seller_key = s.seller_key
),
cell AS (
    SELECT 2 - grouping(year) - grouping(month) AS date_level, 1 - grouping(group_code) AS article_level,
           1 - grouping(branch) AS seller_level, year, month, group_code, branch,
           CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
           -- thousandths of the exact mean, halves away from zero
           sign(sum(price)) * ((20 * CAST(abs(sum(price)) * 100 AS HUGEINT) + count(price)) // (2 * count(price))) AS thousandths
    FROM x GROUP BY GROUPING SETS ((), (year), (year, month)), GROUPING SETS ((), (group_code)), GROUPING SETS ((), (branch))
)
SELECT CAST(date_level AS INTEGER),
       CASE date_level WHEN 0 THEN 'Alle Tage' WHEN 1 THEN CAST(year AS VARCHAR) ELSE year || '.' || month END,
       CAST(article_level AS INTEGER), CASE article_level WHEN 0 THEN 'Alle Artikel' ELSE group_code END,
       CAST(seller_level AS INTEGER), CASE seller_level WHEN 0 THEN 'Alle Kunden' ELSE branch END,
       quantity, avg_price, CAST(quantity AS VARCHAR),
       regexp_replace(CAST(CAST(thousandths AS DECIMAL(18,0)) * 0.001 AS VARCHAR), '\\.?0+$', '')
FROM cell
"""

DISTINCT_CUSTOMERS_SQL = RECEIPT_STAR_CTES + """,
cells AS (
    SELECT d.year, d.month, d.day, g.group_code, s.branch, s.seller_name, f.customer_key
    FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_group g USING (group_key) JOIN dim_seller s USING (seller_key)
)
SELECT CAST(3 - grouping(year) - grouping(month) - grouping(day) AS INTEGER) AS date_level, year, month, day,
       CAST(1 - grouping(group_code) AS INTEGER) AS article_level, group_code,
       CAST(2 - grouping(branch) - grouping(seller_name) AS INTEGER) AS seller_level, branch, seller_name,
       count(DISTINCT customer_key) AS customers
FROM cells
GROUP BY ROLLUP (year, month, day), ROLLUP (group_code), ROLLUP (branch, seller_name)
"""
