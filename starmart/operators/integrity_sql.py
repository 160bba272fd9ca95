"""Reference SQL (DuckDB dialect) for the key, domain and hierarchy checks."""

ORPHAN_RECEIPT_LINES_SQL = """
WITH lines AS (
    SELECT NULLIF(trim(branch), '') AS branch, NULLIF(trim(seller_name), '') AS seller_name,
           article_no, sale_date, received_at
    FROM receipt_lines
),
staged AS (SELECT * FROM lines WHERE branch IS NOT NULL),
sellers AS (
    SELECT NULLIF(trim(seller_name), '') AS seller_name, NULLIF(trim(branch), '') AS branch FROM seller_file
)
SELECT 'branch' AS "check", branch AS value, branch, seller_name, article_no, sale_date, received_at
FROM staged WHERE branch NOT IN (SELECT branch FROM sellers WHERE branch IS NOT NULL)
UNION ALL
SELECT 'seller', seller_name, branch, seller_name, article_no, sale_date, received_at
FROM staged WHERE seller_name IS NOT NULL
  AND seller_name NOT IN (SELECT seller_name FROM sellers WHERE seller_name IS NOT NULL)
UNION ALL
SELECT 'seller_pair', seller_name || '|' || branch, branch, seller_name, article_no, sale_date, received_at
FROM staged s WHERE seller_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sellers x WHERE x.seller_name = s.seller_name AND x.branch = s.branch)
UNION ALL
SELECT 'article', CAST(article_no AS VARCHAR), branch, seller_name, article_no, sale_date, received_at
FROM staged WHERE article_no IS NOT NULL
  AND article_no NOT IN (SELECT article_no FROM article_master WHERE article_no IS NOT NULL)
"""

ORPHAN_CUSTOMER_NUMBERS_SQL = """
SELECT customer_no, count(*) AS lines FROM receipt_lines
WHERE customer_no IS NOT NULL
  AND customer_no NOT IN (SELECT customer_no FROM customer_file WHERE customer_no IS NOT NULL)
GROUP BY customer_no
"""

_KEY_GROUPS = """
WITH a AS (SELECT article_no, NULLIF(trim(article_name), '') AS article_name,
                  NULLIF(trim(group_code), '') AS group_code, NULLIF(trim(group_name), '') AS group_name
           FROM article_master),
s AS (SELECT NULLIF(trim(seller_name), '') AS seller_name, NULLIF(trim(branch), '') AS branch, birth_date,
             NULLIF(trim(home_town), '') AS home_town FROM seller_file),
c AS (SELECT customer_no, NULLIF(trim(first_name), '') AS first_name, NULLIF(trim(last_name), '') AS last_name,
             NULLIF(trim(street), '') AS street, NULLIF(trim(postcode), '') AS postcode,
             NULLIF(trim(city), '') AS city FROM customer_file),
groups AS (
    SELECT 'article_master' AS source, CAST(article_no AS VARCHAR) AS key_value, count(*) AS rows,
           count(DISTINCT (article_no, article_name, group_code, group_name)) AS distinct_rows
    FROM a GROUP BY article_no
    UNION ALL
    SELECT 'seller_file', CASE WHEN seller_name IS NOT NULL AND branch IS NOT NULL
                               THEN seller_name || '|' || branch END,
           count(*), count(DISTINCT (seller_name, branch, birth_date, home_town))
    FROM s GROUP BY CASE WHEN seller_name IS NOT NULL AND branch IS NOT NULL THEN seller_name || '|' || branch END
    UNION ALL
    SELECT 'customer_file', CAST(customer_no AS VARCHAR), count(*),
           count(DISTINCT (customer_no, first_name, last_name, street, postcode, city))
    FROM c GROUP BY customer_no
)
"""

DUPLICATE_NATURAL_KEYS_SQL = _KEY_GROUPS + """
SELECT source, key_value, rows, distinct_rows FROM groups WHERE key_value IS NULL OR rows > 1
"""

CHECK_TEXT_DOMAINS_SQL = """
WITH v AS (
    SELECT 'receipt_lines' AS table_name, 'branch' AS column_name, trim(branch) AS value, 50 AS width FROM receipt_lines
    UNION ALL SELECT 'receipt_lines', 'seller_name', trim(seller_name), 50 FROM receipt_lines
    UNION ALL SELECT 'article_master', 'article_name', trim(article_name), 30 FROM article_master
    UNION ALL SELECT 'article_master', 'group_code', trim(group_code), 1 FROM article_master
    UNION ALL SELECT 'article_master', 'group_name', trim(group_name), 20 FROM article_master
    UNION ALL SELECT 'customer_file', 'first_name', trim(first_name), 50 FROM customer_file
    UNION ALL SELECT 'customer_file', 'last_name', trim(last_name), 50 FROM customer_file
    UNION ALL SELECT 'customer_file', 'street', trim(street), 50 FROM customer_file
    UNION ALL SELECT 'customer_file', 'city', trim(city), 50 FROM customer_file
    UNION ALL SELECT 'customer_file', 'postcode', trim(postcode), -1 FROM customer_file
    UNION ALL SELECT 'seller_file', 'seller_name', trim(seller_name), 50 FROM seller_file
    UNION ALL SELECT 'seller_file', 'branch', trim(branch), 50 FROM seller_file
    UNION ALL SELECT 'seller_file', 'home_town', trim(home_town), 50 FROM seller_file
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS rows
FROM v
WHERE value IS NOT NULL
  AND ((width >= 0 AND length(value) > width) OR (width < 0 AND NOT regexp_full_match(value, '[0-9]{5}')))
GROUP BY table_name, column_name, value
"""

CHECK_HIERARCHIES_SQL = """
WITH a AS (SELECT CAST(article_no AS VARCHAR) AS article_no, NULLIF(trim(article_name), '') AS article_name,
                  NULLIF(trim(group_code), '') AS group_code, NULLIF(trim(group_name), '') AS group_name
           FROM article_master),
s AS (SELECT NULLIF(trim(seller_name), '') AS seller_name, NULLIF(trim(branch), '') AS branch FROM seller_file),
pairs AS (
    SELECT DISTINCT 'article_name->group_code' AS "check", article_name AS child, group_code AS parent FROM a
    UNION SELECT DISTINCT 'group_code->group_name', group_code, group_name FROM a
    UNION SELECT DISTINCT 'article_no->article_name', article_no, article_name FROM a
    UNION SELECT DISTINCT 'seller_name->branch', seller_name, branch FROM s
)
SELECT "check", child, count(*) AS parents, list_sort(list(parent)) AS sample_parents
FROM pairs WHERE child IS NOT NULL AND parent IS NOT NULL
GROUP BY "check", child HAVING count(*) > 1
"""

VALIDATE_DIMENSION_SOURCES_SQL = _KEY_GROUPS + """,
orphans AS (SELECT * FROM (""" + ORPHAN_RECEIPT_LINES_SQL + """)),
counts AS (
    SELECT 'duplicate_' || CASE source WHEN 'article_master' THEN 'article_no' WHEN 'seller_file' THEN 'seller_pair'
                                ELSE 'customer_no' END AS "check", sum(rows) AS violations
    FROM groups WHERE key_value IS NOT NULL AND rows > 1 GROUP BY 1
    UNION ALL
    SELECT 'null_' || CASE source WHEN 'article_master' THEN 'article_no' WHEN 'seller_file' THEN 'seller_pair'
                           ELSE 'customer_no' END, sum(rows)
    FROM groups WHERE key_value IS NULL GROUP BY 1
    UNION ALL
    SELECT 'orphan_' || "check", count(*) FROM orphans GROUP BY 1
    UNION ALL
    SELECT 'orphan_customer_no', count(*) FROM (""" + ORPHAN_CUSTOMER_NUMBERS_SQL + """)
),
checks AS (
    SELECT * FROM (VALUES ('duplicate_article_no', true), ('duplicate_seller_pair', true),
        ('duplicate_customer_no', true), ('null_article_no', true), ('null_seller_pair', true),
        ('null_customer_no', true), ('orphan_branch', false), ('orphan_seller', false),
        ('orphan_seller_pair', false), ('orphan_article', false), ('orphan_customer_no', false))
        t("check", blocking)
)
SELECT k."check", CAST(coalesce(c.violations, 0) AS BIGINT) AS violations, k.blocking,
       coalesce(c.violations, 0) = 0 AS passed
FROM checks k LEFT JOIN counts c ON c."check" = k."check"
"""
