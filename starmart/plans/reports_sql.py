"""Reference SQL (DuckDB dialect) for the receipt load and its reports.

Plain SQL over the raw source tables, registered as views under their own
names. It states what each job returns without any of the Spark-side
strategy (pre-aggregation, salting, bucketed ranks), so tests can compare
the two. Surrogate key values are free, so none of these queries exposes them.
"""

# Cleansing, dimensions and fact of the receipt load, as common table expressions.
RECEIPT_STAR_CTES = """
WITH RECURSIVE recode_walk AS (
    SELECT bad_article_no AS start_no, good_article_no AS cur, 1 AS steps, [bad_article_no] AS seen
    FROM article_recodes
    UNION ALL
    SELECT w.start_no, r.good_article_no, w.steps + 1, list_append(w.seen, w.cur)
    FROM recode_walk w JOIN article_recodes r ON r.bad_article_no = w.cur
    WHERE NOT list_contains(w.seen, w.cur)
),
recode_final AS (
    SELECT b.bad_article_no, w.cur AS final_article_no, w.steps
    FROM article_recodes b
    LEFT JOIN (
        SELECT * FROM recode_walk x
        WHERE NOT EXISTS (SELECT 1 FROM article_recodes r2 WHERE r2.bad_article_no = x.cur)
    ) w ON w.start_no = b.bad_article_no
),
trimmed AS (
    SELECT NULLIF(trim(branch), '') AS branch, sale_date, article_no, quantity, price,
           NULLIF(trim(seller_name), '') AS seller_name, customer_no, received_at
    FROM receipt_lines
),
clean AS (
    SELECT t.branch,
           CASE WHEN t.sale_date > DATE '2100-12-31'
                THEN CAST(t.sale_date - INTERVAL 100 YEAR AS DATE) ELSE t.sale_date END AS sale_date,
           CASE WHEN rf.bad_article_no IS NOT NULL THEN rf.final_article_no ELSE t.article_no END AS article_no,
           t.quantity,
           CASE WHEN t.price > 1000.00 THEN CAST(1.49 AS DECIMAL(6,2)) ELSE t.price END AS price,
           t.seller_name,
           CASE WHEN t.customer_no IN (SELECT customer_no FROM customer_file WHERE customer_no IS NOT NULL)
                THEN t.customer_no END AS customer_no,
           t.received_at
    FROM trimmed t LEFT JOIN recode_final rf ON rf.bad_article_no = t.article_no
    WHERE t.branch IS NOT NULL
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_no) AS customer_key, customer_no,
           min(NULLIF(trim(first_name), '')) AS first_name, min(NULLIF(trim(last_name), '')) AS last_name,
           min(NULLIF(trim(street), '')) AS address, min(NULLIF(trim(postcode), '')) AS postcode,
           min(NULLIF(trim(city), '')) AS city
    FROM customer_file WHERE customer_no IS NOT NULL GROUP BY customer_no
),
dim_seller AS (
    SELECT row_number() OVER (ORDER BY seller_name, branch) AS seller_key, seller_name, branch,
           min(birth_date) AS birth_date, min(home_town) AS home_town
    FROM (SELECT NULLIF(trim(seller_name), '') AS seller_name, NULLIF(trim(branch), '') AS branch,
                 birth_date, NULLIF(trim(home_town), '') AS home_town FROM seller_file)
    WHERE seller_name IS NOT NULL AND branch IS NOT NULL
    GROUP BY seller_name, branch
),
dim_article AS (
    SELECT row_number() OVER (ORDER BY article_no) AS article_key, article_no,
           min(NULLIF(trim(article_name), '')) AS article_name, min(NULLIF(trim(group_code), '')) AS group_code
    FROM article_master WHERE article_no IS NOT NULL GROUP BY article_no
),
dim_group AS (
    SELECT row_number() OVER (ORDER BY group_code) AS group_key, group_code, min(group_name) AS group_name
    FROM (SELECT NULLIF(trim(group_code), '') AS group_code, NULLIF(trim(group_name), '') AS group_name
          FROM article_master)
    WHERE group_code IS NOT NULL GROUP BY group_code
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY sale_date) AS date_key, sale_date,
           CAST(day(sale_date) AS INTEGER) AS day, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(year(sale_date) AS INTEGER) AS year
    FROM (SELECT DISTINCT sale_date FROM clean WHERE sale_date IS NOT NULL)
),
keyed AS (
    SELECT c.*, s.seller_key, a.article_key, a.group_code, g.group_key, d.date_key, cu.customer_key
    FROM clean c
    LEFT JOIN dim_seller s ON s.seller_name = c.seller_name AND s.branch = c.branch
    LEFT JOIN dim_article a ON a.article_no = c.article_no
    LEFT JOIN dim_group g ON g.group_code = a.group_code
    LEFT JOIN dim_date d ON d.sale_date = c.sale_date
    LEFT JOIN dim_customer cu ON cu.customer_no = c.customer_no
),
fact_sales AS (
    SELECT quantity, price, customer_key, seller_key, article_key, group_key, date_key
    FROM keyed
    WHERE seller_key IS NOT NULL AND article_key IS NOT NULL AND group_key IS NOT NULL AND date_key IS NOT NULL
)
"""

CLEANSE_RECEIPTS_SQL = RECEIPT_STAR_CTES + "SELECT * FROM clean"

LOAD_RECEIPT_STAR_SQL = RECEIPT_STAR_CTES + """
SELECT branch, seller_name, sale_date, article_no, group_code, customer_no, quantity, price,
       seller_key, date_key, article_key, group_key, customer_key
FROM keyed
WHERE seller_key IS NOT NULL AND article_key IS NOT NULL AND group_key IS NOT NULL AND date_key IS NOT NULL
"""

BUILD_DATE_DIMENSION_SQL = RECEIPT_STAR_CTES + "SELECT date_key, sale_date, day, month, year FROM dim_date"

LOAD_CUSTOMER_DIMENSION_SQL = RECEIPT_STAR_CTES + "SELECT * FROM dim_customer"
LOAD_SELLER_DIMENSION_SQL = RECEIPT_STAR_CTES + "SELECT * FROM dim_seller"
LOAD_ARTICLE_DIMENSION_SQL = RECEIPT_STAR_CTES + "SELECT * FROM dim_article"
LOAD_GROUP_DIMENSION_SQL = RECEIPT_STAR_CTES + "SELECT * FROM dim_group"

REVENUE_BY_BRANCH_MONTH_SQL = RECEIPT_STAR_CTES + """
SELECT s.branch, d.month, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
RIGHT JOIN dim_seller s ON f.seller_key = s.seller_key
RIGHT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.branch, d.month
"""

REVENUE_CUBE_BRANCH_MONTH_SQL = RECEIPT_STAR_CTES + """
SELECT coalesce(s.branch, ' ') AS branch, d.month,
       CAST(grouping(s.branch) * 2 + grouping(d.month) AS BIGINT) AS grouping_id,
       CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
RIGHT JOIN dim_seller s ON f.seller_key = s.seller_key
RIGHT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY CUBE (s.branch, d.month)
"""

ARTICLE_QUANTITY_BY_BRANCH_CTE = """,
article_branch AS (
    SELECT s.branch, CAST(sum(f.quantity) AS BIGINT) AS quantity
    FROM fact_sales f
    RIGHT JOIN dim_seller s ON f.seller_key = s.seller_key
    RIGHT JOIN dim_date d ON f.date_key = d.date_key
    RIGHT JOIN dim_article a ON f.article_key = a.article_key
    WHERE a.article_no = (
        SELECT a2.article_no FROM fact_sales f2 JOIN dim_article a2 ON f2.article_key = a2.article_key
        GROUP BY a2.article_no ORDER BY count(*) DESC, a2.article_no LIMIT 1)
      AND d.sale_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
    GROUP BY s.branch
)
"""

FIRST_BRANCH_FOR_ARTICLE_SQL = RECEIPT_STAR_CTES + ARTICLE_QUANTITY_BY_BRANCH_CTE + """
SELECT branch, quantity FROM article_branch ORDER BY branch NULLS LAST LIMIT 1
"""

TOP_BRANCHES_FOR_ARTICLE_SQL = RECEIPT_STAR_CTES + ARTICLE_QUANTITY_BY_BRANCH_CTE + """
SELECT branch, quantity FROM article_branch
WHERE quantity = (SELECT max(quantity) FROM article_branch)
"""

REVENUE_BY_GROUP_SQL = RECEIPT_STAR_CTES + """
SELECT g.group_code, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f RIGHT JOIN dim_group g ON f.group_key = g.group_key
GROUP BY g.group_code
"""

GROUP_SHARE_CTE = """,
group_qty AS (
    SELECT s.branch, g.group_code, g.group_name, sum(f.quantity) AS quantity
    FROM fact_sales f
    RIGHT JOIN dim_seller s ON f.seller_key = s.seller_key
    RIGHT JOIN dim_group g ON f.group_key = g.group_key
    GROUP BY s.branch, g.group_code, g.group_name
),
group_share AS (
    SELECT branch, group_code, group_name, quantity,
           sum(quantity) OVER (PARTITION BY branch) AS branch_quantity
    FROM group_qty
)
"""

GROUP_SHARE_BY_BRANCH_SQL = RECEIPT_STAR_CTES + GROUP_SHARE_CTE + """
SELECT branch, group_code,
       CASE WHEN branch_quantity = 0 THEN NULL
            ELSE CAST((2000 * quantity + branch_quantity) // (2 * branch_quantity) AS DOUBLE) / 1000 END AS share
FROM group_share
"""

ONE_GROUP_SHARE_BY_BRANCH_SQL = RECEIPT_STAR_CTES + GROUP_SHARE_CTE + """
SELECT branch, group_name,
       CASE WHEN branch_quantity = 0 THEN NULL
            ELSE CAST((2000 * quantity + branch_quantity) // (2 * branch_quantity) AS DOUBLE) / 1000 END AS share
FROM group_share
WHERE group_name = (
    SELECT g.group_name FROM fact_sales f JOIN dim_group g ON f.group_key = g.group_key
    GROUP BY g.group_code, g.group_name ORDER BY count(*) DESC, g.group_code LIMIT 1)
"""

REVENUE_BY_CUSTOMER_SQL = RECEIPT_STAR_CTES + """
SELECT c.customer_no, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f FULL JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_no
"""

REVENUE_BY_CUSTOMER_DAY_SQL = RECEIPT_STAR_CTES + """
SELECT c.customer_no, d.sale_date, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
RIGHT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY c.customer_no, d.sale_date
"""

REVENUE_BY_SELLER_DAY_SQL = RECEIPT_STAR_CTES + """
SELECT s.branch, s.seller_name, d.sale_date, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
RIGHT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY s.branch, s.seller_name, d.sale_date
"""

SALE_CUSTOMER_NUMBERS_SQL = RECEIPT_STAR_CTES + """
SELECT c.customer_no FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
"""

DISTINCT_SALE_CUSTOMERS_SQL = RECEIPT_STAR_CTES + """
SELECT DISTINCT c.customer_no FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
"""

SALES_DETAIL_SQL = RECEIPT_STAR_CTES + """
SELECT a.article_name, c.customer_no, f.quantity, f.price,
       CAST(f.quantity * f.price AS DECIMAL(17,2)) AS line_total
FROM fact_sales f
LEFT JOIN dim_article a ON f.article_key = a.article_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
"""

SALES_WITH_MEMBERS_SQL = RECEIPT_STAR_CTES + """
SELECT s.branch, s.seller_name, s.home_town, d.sale_date, a.article_no, a.article_name, g.group_name,
       c.customer_no, c.last_name, c.address, f.quantity, f.price
FROM fact_sales f
LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_article a ON f.article_key = a.article_key
LEFT JOIN dim_group g ON f.group_key = g.group_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
"""

CUSTOMER_MONTH_CTE = """,
customer_month AS (
    SELECT strftime(d.sale_date, '%m-%Y') AS month_label, c.customer_no,
           CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
    FROM fact_sales f
    FULL JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    GROUP BY strftime(d.sale_date, '%m-%Y'), c.customer_no
),
customer_month_share AS (
    SELECT month_label, customer_no, revenue,
           CAST(revenue * 100 AS HUGEINT) AS a,
           CAST(sum(revenue) OVER (PARTITION BY month_label) * 100 AS HUGEINT) AS b
    FROM customer_month
)
"""

_SHARE_FROM_CENTS = """
CASE WHEN b = 0 OR a IS NULL OR b IS NULL THEN NULL
     ELSE sign(a) * sign(b) * CAST((2000 * abs(a) + abs(b)) // (2 * abs(b)) AS DOUBLE) / 1000 END AS share
"""

CUSTOMER_MONTH_RANKING_SQL = RECEIPT_STAR_CTES + CUSTOMER_MONTH_CTE + """
SELECT CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank,
       month_label, customer_no, revenue,""" + _SHARE_FROM_CENTS + """
FROM customer_month_share
"""

CUSTOMER_RANK_WITHIN_MONTH_SQL = RECEIPT_STAR_CTES + CUSTOMER_MONTH_CTE + """
SELECT CAST(rank() OVER (PARTITION BY month_label ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank,
       month_label, customer_no, revenue,""" + _SHARE_FROM_CENTS + """
FROM customer_month_share
"""

REVENUE_BY_MONTH_GROUP_SQL = RECEIPT_STAR_CTES + """
SELECT strftime(d.sale_date, '%m-%Y') AS month_label, g.group_name,
       CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
FULL JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_group g ON f.group_key = g.group_key
GROUP BY strftime(d.sale_date, '%m-%Y'), g.group_name
"""

REVENUE_BY_GROUP_MONTH_SQL = RECEIPT_STAR_CTES + """
SELECT g.group_name, strftime(d.sale_date, '%m-%Y') AS month_label,
       CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
FROM fact_sales f
FULL JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_group g ON f.group_key = g.group_key
GROUP BY g.group_name, strftime(d.sale_date, '%m-%Y')
"""

SELLER_SHARE_OF_BRANCH_SQL = RECEIPT_STAR_CTES + """,
seller_month AS (
    SELECT s.branch, s.seller_name, d.year, d.month, CAST(sum(f.quantity) AS BIGINT) AS quantity,
           CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
    FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY s.branch, s.seller_name, d.year, d.month
),
whole AS (
    SELECT *, sum(quantity) OVER w AS all_quantity, sum(revenue) OVER w AS all_revenue
    FROM seller_month WINDOW w AS (PARTITION BY branch, year, month)
)
SELECT branch, seller_name, year, month, quantity, revenue,
       round(CAST(quantity AS DOUBLE) / nullif(all_quantity, 0), 3) AS quantity_share,
       round(CAST(revenue AS DOUBLE) / nullif(all_revenue, 0), 3) AS revenue_share
FROM whole
"""

REVENUE_AGAINST_LAST_YEAR_SQL = RECEIPT_STAR_CTES + """,
months AS (
    SELECT s.branch, d.year, d.month, CAST(sum(f.quantity * f.price) AS DECIMAL(27,2)) AS revenue
    FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY s.branch, d.year, d.month
)
SELECT m.branch, m.year, m.month, m.revenue,
       CAST((SELECT sum(x.revenue) FROM months x
             WHERE x.branch = m.branch AND x.year = m.year AND x.month <= m.month) AS DECIMAL(37,2)) AS year_to_date,
       l.revenue AS last_year_revenue,
       round(CAST(m.revenue - l.revenue AS DOUBLE) / nullif(CAST(l.revenue AS DOUBLE), 0), 3) AS change
FROM months m LEFT JOIN months l ON l.branch = m.branch AND l.year = m.year - 1 AND l.month = m.month
"""

SUGGEST_ARTICLE_RECODES_SQL = RECEIPT_STAR_CTES + """,
used AS (SELECT article_no, count(*) AS line_count FROM clean WHERE article_no IS NOT NULL GROUP BY article_no),
candidate AS (
    SELECT u.article_no, a.article_no AS other, coalesce(o.line_count, 0) AS lines,
           row_number() OVER (PARTITION BY u.article_no ORDER BY coalesce(o.line_count, 0) DESC, a.article_no) AS place,
           count(*) OVER (PARTITION BY u.article_no) AS candidates
    FROM used u
    JOIN dim_article a ON (a.article_no < 0) = (u.article_no < 0)
     AND length(CAST(a.article_no AS VARCHAR)) = length(CAST(u.article_no AS VARCHAR))
     AND hamming(CAST(a.article_no AS VARCHAR), CAST(u.article_no AS VARCHAR)) = 1
    LEFT JOIN used o ON o.article_no = a.article_no
)
SELECT u.article_no, u.line_count, c.other AS suggested_article_no, c.lines AS suggested_line_count,
       coalesce(c.candidates, 0) AS candidates
FROM used u LEFT JOIN candidate c ON c.article_no = u.article_no AND c.place = 1
WHERE u.article_no NOT IN (SELECT article_no FROM dim_article)
"""
