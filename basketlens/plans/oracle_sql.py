"""DuckDB statements that state what several queries return, used to test them.

Each statement reads the raw tables under their own names and rebuilds the
cleaning steps it needs as common table expressions, independently of the
Spark code.  File position is the scan order of the export (``row_number()``
over a single-file scan).  DuckDB divides decimals as doubles, so percentages
may differ from the Spark results in the last digit on exact ties.
"""

# Keep-first deduplication, postal cleaning and EUR pricing of lines.
SALES_PRELUDE = r"""
WITH so AS (SELECT *, row_number() OVER () - 1 AS rp FROM sales_order),
soi AS (SELECT *, row_number() OVER () - 1 AS rp FROM sales_order_item),
d_orders AS (
    SELECT pk_sales_order, created_at, country_code, postal_code, currency, currency_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY pk_sales_order ORDER BY rp) AS rn FROM so) WHERE rn = 1),
first_items AS (
    SELECT pk_sales_order_item, fk_sales_order, fk_item, product_price_local_currency, product_cost_eur, sold_qty
    FROM (SELECT *, row_number() OVER (PARTITION BY pk_sales_order_item ORDER BY rp) AS rn FROM soi) WHERE rn = 1),
d_items AS (SELECT * FROM first_items WHERE fk_item IS NOT NULL),
c_orders AS (
    SELECT *, regexp_full_match(postal_code_clean, '[0-9]{3,5}') AS postal_code_valid FROM (
        SELECT *, regexp_replace(regexp_replace(regexp_replace(coalesce(postal_code, ''), '\.0$', ''),
                                                '^\s+|\s+$', '', 'g'), '[ -]', '', 'g') AS postal_code_clean
        FROM d_orders)),
k_orders AS (
    SELECT *, CASE WHEN postal_code_valid THEN
                  CASE WHEN country_code = 'SK' AND length(postal_code_clean) = 4
                       THEN '0' || postal_code_clean ELSE postal_code_clean END END AS psc_fixed
    FROM c_orders),
parsed AS (
    SELECT i.pk_sales_order_item, i.fk_sales_order, i.fk_item, o.currency, o.created_at,
           coalesce(TRY_CAST(regexp_replace(o.currency_rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)), 1) AS currency_rate,
           coalesce(TRY_CAST(regexp_replace(i.sold_qty, '^\s+|\s+$', '', 'g') AS DECIMAL(12,3)), 0) AS sold_qty,
           coalesce(TRY_CAST(regexp_replace(i.product_price_local_currency, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)), 0) AS price,
           coalesce(TRY_CAST(regexp_replace(i.product_cost_eur, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)), 0) AS unit_cost
    FROM d_items i LEFT JOIN d_orders o ON i.fk_sales_order = o.pk_sales_order),
priced AS (
    SELECT *, CAST(round(CAST(price_eur AS DECIMAL(38,4)) * sold_qty, 4) AS DECIMAL(18,4)) AS revenue_eur,
              CAST(round(CAST(unit_cost AS DECIMAL(38,6)) * sold_qty, 4) AS DECIMAL(18,4)) AS cost_eur
    FROM (SELECT *, CAST(round(CAST(price AS DECIMAL(38,6)) * currency_rate, 4) AS DECIMAL(18,4)) AS price_eur
          FROM parsed)),
lines AS (
    SELECT pk_sales_order_item, fk_sales_order, fk_item, currency, currency_rate, sold_qty, price_eur, revenue_eur,
           cost_eur, CAST(revenue_eur - cost_eur AS DECIMAL(18,4)) AS margin_eur,
           CASE WHEN revenue_eur <> 0 THEN -- in whole numbers, because a double can miss an exact tie
               sign(revenue_eur - cost_eur) * sign(revenue_eur)
               * ((abs(CAST((revenue_eur - cost_eur) * 10000 AS HUGEINT)) * 20000 + abs(CAST(revenue_eur * 10000 AS HUGEINT)))
                  // (2 * abs(CAST(revenue_eur * 10000 AS HUGEINT)))) / 100.0 END AS margin_pct,
           strftime(created_at, '%Y-%m') AS month
    FROM priced),
paid AS (SELECT * FROM lines WHERE price_eur > 0)
"""

DEDUPE_ORDERS = SALES_PRELUDE + "SELECT * FROM d_orders"

CLEAN_ORDERS = SALES_PRELUDE + """
SELECT pk_sales_order, country_code, postal_code, postal_code_clean, postal_code_valid, psc_fixed FROM k_orders"""

DEDUPE_ITEMS = SALES_PRELUDE + "SELECT * FROM d_items"

CLEAN_LINES = SALES_PRELUDE + "SELECT * FROM lines"

PAID_LINES = SALES_PRELUDE + """
SELECT pk_sales_order_item, fk_sales_order, fk_item, price_eur, revenue_eur, cost_eur, month FROM paid"""

ITEM_COUNT_PER_ORDER = SALES_PRELUDE + """
SELECT o.pk_sales_order, count(l.pk_sales_order_item) AS item_count
FROM d_orders o LEFT JOIN lines l ON l.fk_sales_order = o.pk_sales_order
GROUP BY o.pk_sales_order"""

ORDER_REVENUE = SALES_PRELUDE + """
SELECT fk_sales_order, sum(revenue_eur) AS revenue_eur FROM paid GROUP BY fk_sales_order"""

DISTINCT_POSTAL_KEYS = SALES_PRELUDE + """
SELECT DISTINCT postal_code_clean, psc_fixed, country_code FROM k_orders WHERE postal_code_valid"""

MONTHLY_MARGIN_DETAIL = SALES_PRELUDE + """
SELECT fk_item, month, sum(revenue_eur) AS total_revenue_eur, sum(cost_eur) AS total_cost_eur,
       sum(sold_qty) AS total_qty, count(DISTINCT fk_sales_order) AS order_count,
       sum(revenue_eur) - sum(cost_eur) AS margin_eur,
       CASE WHEN sum(revenue_eur) <> 0 THEN round((sum(revenue_eur) - sum(cost_eur)) * 100 / sum(revenue_eur), 2) END
           AS margin_pct
FROM paid WHERE month IS NOT NULL GROUP BY fk_item, month"""

MONTHLY_MARGIN_BODY = """
SELECT fk_item, month, round(sum(revenue_eur), 4) AS total_revenue_eur, round(sum(cost_eur), 4) AS total_cost_eur,
       round(sum(revenue_eur) - sum(cost_eur), 4) AS margin_eur,
       CASE WHEN sum(revenue_eur) <> 0 THEN round((sum(revenue_eur) - sum(cost_eur)) * 100 / sum(revenue_eur), 2) END
           AS margin_pct
FROM paid GROUP BY fk_item, month"""

MONTHLY_MARGIN = SALES_PRELUDE + MONTHLY_MARGIN_BODY

MARGIN_LAG = SALES_PRELUDE + f""",
mm AS ({MONTHLY_MARGIN_BODY})
SELECT fk_item, month, margin_pct, lag(margin_pct) OVER (PARTITION BY fk_item ORDER BY month) AS prev_margin
FROM mm WHERE month IS NOT NULL"""

MARGIN_DECLINE_ALERT = SALES_PRELUDE + f""",
mm AS ({MONTHLY_MARGIN_BODY}),
lagged AS (SELECT fk_item, margin_pct, lag(margin_pct) OVER (PARTITION BY fk_item ORDER BY month) AS prev_margin
           FROM mm WHERE month IS NOT NULL)
SELECT fk_item, count(*) AS months_declining FROM lagged WHERE margin_pct < prev_margin
GROUP BY fk_item HAVING count(*) >= 3"""

PRODUCT_IMPACT = SALES_PRELUDE + """,
totals AS (
    SELECT fk_item, sum(revenue_eur) AS total_revenue_eur, sum(cost_eur) AS total_cost_eur,
           sum(sold_qty) AS total_qty, count(DISTINCT fk_sales_order) AS order_count,
           CASE WHEN sum(revenue_eur) <> 0
                THEN round((sum(revenue_eur) - sum(cost_eur)) * 100 / sum(revenue_eur), 2) END AS margin_pct
    FROM lines GROUP BY fk_item HAVING count(DISTINCT fk_sales_order) >= 100)
SELECT *, round(total_revenue_eur * CAST(margin_pct AS DECIMAL(10,2)) / 100, 2) AS impact_score
FROM totals WHERE round(total_revenue_eur * CAST(margin_pct AS DECIMAL(10,2)) / 100, 2) > 0"""

TOP_PRODUCTS = SALES_PRELUDE + """
SELECT fk_item, round(sum(revenue_eur), 2) AS total_revenue_eur, round(sum(cost_eur), 2) AS total_cost_eur,
       count(DISTINCT fk_sales_order) AS order_count,
       CASE WHEN sum(revenue_eur) <> 0
            THEN round((sum(revenue_eur) - sum(cost_eur)) * 100 / sum(revenue_eur), 2) END AS margin_pct,
       CASE WHEN sum(revenue_eur) <> 0 THEN round(sum(revenue_eur) - sum(cost_eur), 2) END AS impact_score
FROM lines GROUP BY fk_item HAVING count(DISTINCT fk_sales_order) >= 100
ORDER BY impact_score DESC NULLS LAST, fk_item LIMIT 5"""

INPUT_PROFILE = """
SELECT 'orders' AS metric, count(*) AS value FROM sales_order
UNION ALL SELECT 'items', count(*) FROM sales_order_item
UNION ALL SELECT 'orders_' || country_code, count(*) FROM sales_order WHERE country_code IS NOT NULL
GROUP BY country_code"""

KEY_VIOLATIONS = """
SELECT 'categories' AS table_name, 'category_id' AS column_name, CAST(category_id AS VARCHAR) AS key_value,
       count(*) AS row_count
FROM categories GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM customers
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'order_lines', 'item_id', CAST(item_id AS VARCHAR), count(*) FROM order_lines
GROUP BY item_id HAVING item_id IS NULL OR count(*) > 1
UNION ALL SELECT 'customers', 'email', email, count(*) FROM customers
GROUP BY email HAVING email IS NULL OR count(*) > 1"""

FK_VIOLATIONS = """
WITH checks AS (
    SELECT 'categories' AS child_table, 'parent_id' AS fk_column, parent_id AS fk_value FROM categories
        WHERE parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'product_changes', 'category_id', category_id FROM product_changes
        WHERE category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'address_changes', 'customer_id', customer_id FROM address_changes
        WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
        WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'shop_orders', 'address_id', address_id FROM shop_orders
        WHERE address_id NOT IN (SELECT address_id FROM address_changes WHERE address_id IS NOT NULL)
    UNION ALL SELECT 'order_lines', 'order_id', order_id FROM order_lines
        WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_lines', 'product_id', product_id FROM order_lines
        WHERE product_id NOT IN (SELECT product_id FROM product_changes WHERE product_id IS NOT NULL))
SELECT child_table, fk_column, fk_value, count(*) AS row_count FROM checks WHERE fk_value IS NOT NULL
GROUP BY child_table, fk_column, fk_value"""

JOIN_FANOUT_AUDIT = """
WITH l AS (SELECT order_id, count(*) AS left_rows FROM order_lines GROUP BY order_id),
     r AS (SELECT order_id, count(*) AS right_rows FROM shop_orders GROUP BY order_id)
SELECT l.order_id, left_rows, right_rows, left_rows * right_rows AS output_rows
FROM l JOIN r ON l.order_id = r.order_id"""

NORMALIZE_UNIT_PRICE = """
SELECT DISTINCT competitor, name, grams, observed_on, price, round(price * 100 / grams, 4) AS price_per_100g
FROM competitor_offers WHERE NOT is_promo AND price IS NOT NULL AND grams > 0"""

LOAD_GROWTH_AUDIT = """
WITH k AS (SELECT order_id, min(loaded_at) AS first_key FROM shop_orders GROUP BY order_id),
     r AS (SELECT order_id, customer_id, address_id, ordered_at, status, updated_at, min(loaded_at) AS first_row
           FROM shop_orders GROUP BY ALL),
     t AS (SELECT s.loaded_at, s.order_id, k.first_key, r.first_row FROM shop_orders s
           JOIN k ON s.order_id = k.order_id
           JOIN r ON s.order_id IS NOT DISTINCT FROM r.order_id AND s.customer_id IS NOT DISTINCT FROM r.customer_id
                 AND s.address_id IS NOT DISTINCT FROM r.address_id AND s.ordered_at IS NOT DISTINCT FROM r.ordered_at
                 AND s.status IS NOT DISTINCT FROM r.status AND s.updated_at IS NOT DISTINCT FROM r.updated_at),
     p AS (SELECT loaded_at, count(*) AS rows,
                  count(DISTINCT CASE WHEN first_key = loaded_at THEN order_id END) AS new_keys,
                  count(*) FILTER (WHERE first_key < loaded_at) AS repeated_rows,
                  count(*) FILTER (WHERE first_row < loaded_at) AS reloaded_rows
           FROM t GROUP BY loaded_at)
SELECT *, sum(rows) OVER (ORDER BY loaded_at) AS cumulative_rows FROM p"""

PARSE_GEOCODER_RESPONSES = r"""
WITH r AS (SELECT DISTINCT country_code, psc_fixed, body FROM geocoder_responses),
f AS (SELECT country_code, psc_fixed,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') END AS j
      FROM r),
p AS (SELECT country_code, psc_fixed,
             TRY_CAST(json_extract_string(j, '$.lat') AS DOUBLE) AS lat,
             TRY_CAST(json_extract_string(j, '$.lon') AS DOUBLE) AS lon,
             coalesce(nullif(json_extract_string(j, '$.address.city'), ''),
                      nullif(json_extract_string(j, '$.address.town'), ''),
                      nullif(json_extract_string(j, '$.address.village'), ''),
                      nullif(json_extract_string(j, '$.address.municipality'), ''),
                      regexp_replace(split_part(json_extract_string(j, '$.display_name'), ',', 1),
                                     '^\s+|\s+$', '', 'g')) AS city,
             coalesce(json_extract_string(j, '$.address.state'), '') AS region
      FROM f),
q AS (SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
                AND city IS NOT NULL AS ok FROM p)
SELECT country_code, psc_fixed, CASE WHEN ok THEN city END AS city, CASE WHEN ok THEN region END AS region,
       CASE WHEN ok THEN lat END AS latitude, CASE WHEN ok THEN lon END AS longitude,
       CASE WHEN ok THEN 'nominatim' ELSE 'not_found' END AS source
FROM q"""

CLEANING_REPORT = SALES_PRELUDE + """
SELECT 'duplicate_orders' AS metric, CAST(count(*) - count(DISTINCT pk_sales_order) AS DECIMAL(20,1)) AS value
FROM sales_order
UNION ALL SELECT 'duplicate_items', count(*) - count(DISTINCT pk_sales_order_item) FROM sales_order_item
UNION ALL SELECT 'invalid_postal_codes', count(*) FILTER (WHERE NOT postal_code_valid) FROM k_orders
UNION ALL SELECT 'null_postal_codes', count(*) FILTER (WHERE postal_code IS NULL) FROM d_orders
UNION ALL SELECT 'null_products', count(*) FILTER (WHERE fk_item IS NULL) FROM first_items
UNION ALL SELECT 'zero_price_lines', count(*) FILTER (WHERE price_eur = 0) FROM lines
UNION ALL SELECT 'lines', count(*) FROM lines
UNION ALL SELECT 'zero_price_pct', round(100.0 * count(*) FILTER (WHERE price_eur = 0) / count(*), 1) FROM lines"""

CHECK_VIOLATIONS = """
WITH checks AS (
    SELECT 'categories' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM categories
    UNION ALL SELECT 'categories', 'name', 'max_len', count(*) FILTER (WHERE length(name) > 255) FROM categories
    UNION ALL SELECT 'product_changes', 'product_name', 'max_len', count(*) FILTER (WHERE length(product_name) > 255) FROM product_changes
    UNION ALL SELECT 'customers', 'full_name', 'not_null', count(*) FILTER (WHERE full_name IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'registered_at', 'not_null', count(*) FILTER (WHERE registered_at IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'full_name', 'max_len', count(*) FILTER (WHERE length(full_name) > 255) FROM customers
    UNION ALL SELECT 'customers', 'email', 'max_len', count(*) FILTER (WHERE length(email) > 255) FROM customers
    UNION ALL SELECT 'address_changes', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM address_changes
    UNION ALL SELECT 'address_changes', 'street', 'max_len', count(*) FILTER (WHERE length(street) > 255) FROM address_changes
    UNION ALL SELECT 'address_changes', 'city', 'max_len', count(*) FILTER (WHERE length(city) > 100) FROM address_changes
    UNION ALL SELECT 'address_changes', 'region', 'max_len', count(*) FILTER (WHERE length(region) > 100) FROM address_changes
    UNION ALL SELECT 'address_changes', 'postal_code', 'max_len', count(*) FILTER (WHERE length(postal_code) > 20) FROM address_changes
    UNION ALL SELECT 'address_changes', 'country_code', 'max_len', count(*) FILTER (WHERE length(country_code) > 10) FROM address_changes
    UNION ALL SELECT 'shop_orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'ordered_at', 'not_null', count(*) FILTER (WHERE ordered_at IS NULL) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'status', 'allowed', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
        ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')) FROM shop_orders
    UNION ALL SELECT 'order_lines', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'quantity', 'not_null', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'unit_price', 'not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'quantity', 'positive', count(*) FILTER (WHERE quantity <= 0) FROM order_lines)
SELECT * FROM checks WHERE violations > 0"""

QUERIES: dict[str, str] = {
    "parse_geocoder_responses": PARSE_GEOCODER_RESPONSES,
    "dedupe_orders": DEDUPE_ORDERS,
    "clean_orders": CLEAN_ORDERS,
    "dedupe_items": DEDUPE_ITEMS,
    "clean_lines": CLEAN_LINES,
    "paid_lines": PAID_LINES,
    "item_count_per_order": ITEM_COUNT_PER_ORDER,
    "order_revenue": ORDER_REVENUE,
    "distinct_postal_keys": DISTINCT_POSTAL_KEYS,
    "monthly_margin_detail": MONTHLY_MARGIN_DETAIL,
    "monthly_margin": MONTHLY_MARGIN,
    "margin_lag": MARGIN_LAG,
    "margin_decline_alert": MARGIN_DECLINE_ALERT,
    "product_impact": PRODUCT_IMPACT,
    "top_products": TOP_PRODUCTS,
}
