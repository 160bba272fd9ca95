"""Reference SQL (DuckDB dialect) for the online-sales cube."""


def _key_date(col: str) -> str:
    return f"CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE)"


WEB_FACT_CTES = f"""
WITH order_line AS (SELECT DISTINCT * FROM web_order_lines),
fact AS (
    SELECT order_number, line_number, product_key, customer_key,
           {_key_date('order_date_key')} AS order_date, {_key_date('due_date_key')} AS due_date,
           {_key_date('ship_date_key')} AS ship_date,
           order_quantity, unit_price, CAST(order_quantity * unit_price AS DECIMAL(25,4)) AS line_amount
    FROM order_line
    WHERE product_key IN (SELECT product_key FROM web_products)
      AND customer_key IN (SELECT customer_key FROM web_customers)
),
calendar AS (
    SELECT CAST(d AS DATE) AS full_date, year(d) AS year, strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_name
    FROM (SELECT unnest(generate_series(
        (SELECT min(least({_key_date('order_date_key')}, {_key_date('due_date_key')},
                          coalesce({_key_date('ship_date_key')}, {_key_date('order_date_key')}))) FROM web_order_lines)::TIMESTAMP,
        (SELECT max(greatest({_key_date('order_date_key')}, {_key_date('due_date_key')},
                          coalesce({_key_date('ship_date_key')}, {_key_date('order_date_key')}))) FROM web_order_lines)::TIMESTAMP,
        INTERVAL 1 DAY)) AS d)
),
product_flat AS (
    SELECT p.product_key, p.product_name, p.subcategory_key, s.subcategory_name, s.category_key,
           c.category_name, p.list_price
    FROM web_products p
    LEFT JOIN product_subcategories s ON s.subcategory_key = p.subcategory_key
    LEFT JOIN product_categories c ON c.category_key = s.category_key
)
"""

LOAD_WEB_SALES_CUBE_SQL = WEB_FACT_CTES + "SELECT * FROM fact"

FLATTEN_PRODUCT_SNOWFLAKE_SQL = WEB_FACT_CTES + "SELECT * FROM product_flat"

CHECK_SNOWFLAKE_PARENTS_SQL = """
SELECT 'product' AS level, product_key AS child_key, subcategory_key AS parent_key,
       CASE WHEN subcategory_key IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS problem
FROM web_products
WHERE subcategory_key IS NULL OR subcategory_key NOT IN (SELECT subcategory_key FROM product_subcategories)
UNION ALL
SELECT 'subcategory', subcategory_key, category_key,
       CASE WHEN category_key IS NULL THEN 'null_parent' ELSE 'missing_parent' END
FROM product_subcategories
WHERE category_key IS NULL OR category_key NOT IN (SELECT category_key FROM product_categories)
"""

CHECK_WEB_ORDER_KEYS_SQL = f"""
WITH x AS (
    SELECT *, {_key_date('order_date_key')} AS od, {_key_date('due_date_key')} AS dd,
           {_key_date('ship_date_key')} AS sd
    FROM web_order_lines
)
SELECT 'duplicate_order_line' AS "check",
       (SELECT count(*) FROM (SELECT order_number, line_number FROM web_order_lines
                              GROUP BY order_number, line_number HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'orphan_product', count(*) FROM x WHERE product_key NOT IN (SELECT product_key FROM web_products)
UNION ALL SELECT 'orphan_customer', count(*) FROM x WHERE customer_key NOT IN (SELECT customer_key FROM web_customers)
UNION ALL SELECT 'null_ship_date', count(*) FROM x WHERE ship_date_key IS NULL
UNION ALL SELECT 'invalid_date_key', count(*) FROM x
    WHERE (order_date_key IS NOT NULL AND od IS NULL) OR (due_date_key IS NOT NULL AND dd IS NULL)
       OR (ship_date_key IS NOT NULL AND sd IS NULL)
UNION ALL SELECT 'ship_before_order', count(*) FROM x WHERE sd < od
"""

WEB_SALES_ROLE_PLAYING_DATES_SQL = WEB_FACT_CTES + """
SELECT 'order' AS role, c.year, CAST(sum(f.order_quantity) AS BIGINT) AS order_quantity,
       CAST(sum(f.unit_price) AS DECIMAL(29,4)) AS unit_price, count(*) AS lines
FROM fact f LEFT JOIN calendar c ON c.full_date = f.order_date GROUP BY c.year
UNION ALL
SELECT 'due', c.year, CAST(sum(f.order_quantity) AS BIGINT), CAST(sum(f.unit_price) AS DECIMAL(29,4)), count(*)
FROM fact f LEFT JOIN calendar c ON c.full_date = f.due_date GROUP BY c.year
UNION ALL
SELECT 'ship', c.year, CAST(sum(f.order_quantity) AS BIGINT), CAST(sum(f.unit_price) AS DECIMAL(29,4)), count(*)
FROM fact f LEFT JOIN calendar c ON c.full_date = f.ship_date GROUP BY c.year
"""

WEB_SALES_CALENDAR_ROLLUP_SQL = WEB_FACT_CTES + """
SELECT 'all' AS level, NULL::INTEGER AS year, NULL::VARCHAR AS month_name, NULL::VARCHAR AS day_name,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(sum(unit_price) AS DECIMAL(29,4)) AS unit_price,
       count(*) AS lines
FROM fact
UNION ALL
SELECT CASE grouping(c.month_name, c.day_name) WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'day' END,
       c.year, c.month_name, c.day_name, CAST(sum(f.order_quantity) AS BIGINT),
       CAST(sum(f.unit_price) AS DECIMAL(29,4)), count(*)
FROM fact f JOIN calendar c ON c.full_date = f.order_date
GROUP BY GROUPING SETS ((c.year), (c.year, c.month_name), (c.year, c.month_name, c.day_name))
"""

WEB_SALES_BY_ORDER_SQL = WEB_FACT_CTES + """
SELECT order_number, count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       CAST(sum(unit_price) AS DECIMAL(29,4)) AS unit_price, CAST(sum(line_amount) AS DECIMAL(35,4)) AS amount
FROM fact GROUP BY order_number
"""

WEB_SALES_BY_CATEGORY_SQL = WEB_FACT_CTES + """,
x AS (
    SELECT f.order_quantity, f.line_amount, f.product_key,
           CASE WHEN p.subcategory_name IS NOT NULL THEN p.subcategory_key END AS subcategory_key,
           CASE WHEN p.category_name IS NOT NULL THEN p.category_key END AS category_key
    FROM fact f LEFT JOIN product_flat p ON p.product_key = f.product_key
)
SELECT 'all' AS level, NULL::BIGINT AS category_key, NULL::BIGINT AS subcategory_key, NULL::BIGINT AS product_key,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(sum(line_amount) AS DECIMAL(35,4)) AS amount
FROM x
UNION ALL
SELECT CASE grouping(subcategory_key, product_key) WHEN 3 THEN 'category' WHEN 1 THEN 'subcategory'
            ELSE 'product' END,
       category_key, subcategory_key, product_key,
       CAST(sum(order_quantity) AS BIGINT), CAST(sum(line_amount) AS DECIMAL(35,4))
FROM x
GROUP BY GROUPING SETS ((category_key), (category_key, subcategory_key), (category_key, subcategory_key, product_key))
"""

WEB_SALES_CUBE_TOTALS_SQL = WEB_FACT_CTES + """
SELECT CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(sum(unit_price) AS DECIMAL(29,4)) AS unit_price,
       count(*) AS lines, count(DISTINCT order_number) AS orders
FROM fact
"""

WEB_SALES_BY_LAST_NAME_SQL = WEB_FACT_CTES + """
SELECT c.last_name, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.order_quantity) AS BIGINT) AS order_quantity, CAST(sum(f.unit_price) AS DECIMAL(29,4)) AS unit_price
FROM fact f JOIN web_customers c ON c.customer_key = f.customer_key
GROUP BY c.last_name
"""

BUILD_CALENDAR_DIMENSION_SQL = WEB_FACT_CTES + """
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, day_name,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(full_date) AS INTEGER) AS day_of_year, CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
       month_name, CAST(month(full_date) AS INTEGER) AS month, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CASE WHEN month(full_date) <= 6 THEN 1 ELSE 2 END AS semester, CAST(year AS INTEGER) AS year,
       CAST(((month(full_date) - 7 + 12) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       CAST(year(full_date) + CASE WHEN month(full_date) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
FROM calendar
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = WEB_FACT_CTES + """,
basket AS (SELECT DISTINCT order_number, product_key FROM fact),
product AS (SELECT product_key, count(*) AS orders FROM basket GROUP BY product_key),
pair AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
    FROM basket a JOIN basket b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY a.product_key, b.product_key
),
whole AS (SELECT CAST(count(DISTINCT order_number) AS DOUBLE) AS orders FROM fact)
SELECT p.product_a, p.product_b, p.orders, p.orders / w.orders AS support, p.orders / a.orders AS confidence_a_b,
       p.orders / b.orders AS confidence_b_a, (p.orders / w.orders) / ((a.orders / w.orders) * (b.orders / w.orders)) AS lift
FROM pair p JOIN product a ON a.product_key = p.product_a JOIN product b ON b.product_key = p.product_b, whole w
"""
