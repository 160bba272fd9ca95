"""Reference SQL (DuckDB dialect) for the single cleansing steps over raw receipt lines."""

RECEIPT_COLUMNS = "branch, sale_date, article_no, quantity, price, seller_name, customer_no, received_at"

READ_RECEIPT_FILE_SQL = """
SELECT NULLIF(trim(branch), '') AS branch, sale_date, article_no, quantity, price,
       NULLIF(trim(seller_name), '') AS seller_name, customer_no, received_at
FROM receipt_lines
"""

DROP_BRANCHLESS_LINES_SQL = """
SELECT * FROM (
    SELECT NULLIF(trim(branch), '') AS branch, sale_date, article_no, quantity, price,
           seller_name, customer_no, received_at
    FROM receipt_lines)
WHERE branch IS NOT NULL
"""

REPLACE_PRICE_OUTLIERS_SQL = """
SELECT branch, sale_date, article_no, quantity,
       CASE WHEN price > 1000.00 THEN CAST(1.49 AS DECIMAL(6,2)) ELSE price END AS price,
       seller_name, customer_no, received_at
FROM receipt_lines
"""

IMPUTE_PRICE_OUTLIERS_SQL = """
WITH usual AS (
    SELECT article_no, arg_max(price, (lines, -price)) AS usual_price
    FROM (SELECT article_no, price, count(*) AS lines FROM receipt_lines
          WHERE article_no IS NOT NULL AND price IS NOT NULL AND price <= 1000.00
          GROUP BY article_no, price)
    GROUP BY article_no
)
SELECT r.branch, r.sale_date, r.article_no, r.quantity,
       CASE WHEN r.price > 1000.00 THEN u.usual_price ELSE r.price END AS price,
       r.seller_name, r.customer_no, r.received_at
FROM receipt_lines r LEFT JOIN usual u ON u.article_no = r.article_no
"""

REMAP_ARTICLE_NUMBERS_SQL = """
SELECT r.branch, r.sale_date,
       CASE WHEN c.bad_article_no IS NOT NULL THEN c.good_article_no ELSE r.article_no END AS article_no,
       r.quantity, r.price, r.seller_name, r.customer_no, r.received_at
FROM receipt_lines r LEFT JOIN article_recodes c ON c.bad_article_no = r.article_no
"""

RESOLVE_RECODE_CHAINS_SQL = """
WITH RECURSIVE recode_walk AS (
    SELECT bad_article_no AS start_no, good_article_no AS cur, 1 AS steps, [bad_article_no] AS seen
    FROM article_recodes
    UNION ALL
    SELECT w.start_no, r.good_article_no, w.steps + 1, list_append(w.seen, w.cur)
    FROM recode_walk w JOIN article_recodes r ON r.bad_article_no = w.cur
    WHERE NOT list_contains(w.seen, w.cur)
)
SELECT b.bad_article_no, w.cur AS final_article_no, CAST(w.steps AS INTEGER) AS steps
FROM article_recodes b
LEFT JOIN (
    SELECT * FROM recode_walk x
    WHERE NOT EXISTS (SELECT 1 FROM article_recodes r2 WHERE r2.bad_article_no = x.cur)
) w ON w.start_no = b.bad_article_no
"""

NULLIFY_UNKNOWN_CUSTOMERS_SQL = """
SELECT branch, sale_date, article_no, quantity, price, seller_name,
       CASE WHEN customer_no IN (SELECT customer_no FROM customer_file WHERE customer_no IS NOT NULL)
            THEN customer_no END AS customer_no,
       received_at
FROM receipt_lines
"""

REPAIR_SALE_YEARS_SQL = """
SELECT branch,
       CASE WHEN sale_date > DATE '2100-12-31' THEN CAST(sale_date - INTERVAL 100 YEAR AS DATE)
            ELSE sale_date END AS sale_date,
       article_no, quantity, price, seller_name, customer_no, received_at
FROM receipt_lines
"""

ARTICLE_PRICE_LIST_SQL = """
WITH target AS (
    SELECT article_no FROM receipt_lines WHERE article_no IS NOT NULL
    GROUP BY article_no ORDER BY count(*) DESC, article_no LIMIT 1
)
SELECT price, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM receipt_lines WHERE article_no = (SELECT article_no FROM target)
GROUP BY price
"""
