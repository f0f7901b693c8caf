"""SQL statements (DuckDB dialect) for the marketplace jobs.

Each statement reads the landed tables as views named after them and states
what the matching job returns, written independently of the DataFrame code so
the two can be compared. Warehouse ids follow the same deterministic numbering
the loader uses on a first load: dense, in natural-key order.
"""

CURRENT_STATE_CTES = """
o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, order_id
      ORDER BY landed_at DESC, product_id DESC NULLS LAST, provider_id DESC NULLS LAST,
               customer_id DESC NULLS LAST, order_created_date DESC NULLS LAST,
               order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, product_id, provider_id
      ORDER BY landed_at DESC, product_name DESC NULLS LAST, product_description DESC NULLS LAST,
               product_type DESC NULLS LAST, product_price DESC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1),
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, provider_id
      ORDER BY landed_at DESC, provider_name DESC NULLS LAST, provider_address DESC NULLS LAST,
               provider_birthday DESC NULLS LAST, provider_email DESC NULLS LAST) AS rn
    FROM shop_providers) WHERE rn = 1),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, customer_id
      ORDER BY landed_at DESC, customer_name DESC NULLS LAST, customer_address DESC NULLS LAST,
               customer_birthday DESC NULLS LAST, customer_email DESC NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1),
conf AS (
  SELECT o.source_system, o.order_id, o.order_created_date, o.order_completion_date,
         o.order_status, o.provider_id, v.provider_name, v.provider_address,
         v.provider_birthday, v.provider_email, o.product_id, p.product_name,
         p.product_description, p.product_type, p.product_price, o.customer_id,
         c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
         o.landed_at
  FROM o
  JOIN p ON p.source_system = o.source_system AND p.product_id = o.product_id
        AND p.provider_id = o.provider_id
  JOIN v ON v.source_system = o.source_system AND v.provider_id = o.provider_id
  JOIN c ON c.source_system = o.source_system AND c.customer_id = o.customer_id)
"""

WAREHOUSE_CTES = (
    CURRENT_STATE_CTES
    + """,
dc AS (
  SELECT row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id,
         customer_name, customer_address, customer_birthday, customer_email
  FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY customer_name, customer_email
      ORDER BY landed_at DESC, source_system, customer_id) AS rn
    FROM c
    WHERE (customer_name, customer_email) IN (
      SELECT (customer_name, customer_email) FROM conf
      WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL))
  WHERE rn = 1),
dv AS (
  SELECT row_number() OVER (ORDER BY provider_name, provider_email) AS provider_id,
         provider_name, provider_address, provider_birthday, provider_email
  FROM (
    SELECT v.*, row_number() OVER (
      PARTITION BY provider_name, provider_email
      ORDER BY landed_at DESC, source_system, provider_id) AS rn
    FROM v
    WHERE (provider_name, provider_email) IN (
      SELECT (provider_name, provider_email) FROM conf
      WHERE provider_name IS NOT NULL AND provider_email IS NOT NULL))
  WHERE rn = 1),
dp AS (
  SELECT row_number() OVER (ORDER BY product_name, product_description, product_price)
           AS product_id,
         product_name, product_description, product_type, product_price
  FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY product_name, product_description, product_price
      ORDER BY landed_at DESC, source_system, product_id, provider_id) AS rn
    FROM p
    WHERE (product_name, product_description, product_price) IN (
      SELECT (product_name, product_description, product_price) FROM conf
      WHERE product_name IS NOT NULL AND product_description IS NOT NULL
        AND product_price IS NOT NULL))
  WHERE rn = 1),
fo AS (
  SELECT product_name, product_description, product_price, provider_name, provider_email,
         customer_name, customer_email, order_created_date, order_completion_date,
         order_status
  FROM (
    SELECT conf.*, row_number() OVER (
      PARTITION BY product_name, product_description, product_price, provider_name,
                   provider_email, customer_name, customer_email, order_created_date
      ORDER BY landed_at DESC, source_system DESC, order_id DESC) AS rn
    FROM conf
    WHERE product_name IS NOT NULL AND product_description IS NOT NULL
      AND product_price IS NOT NULL AND provider_name IS NOT NULL
      AND provider_email IS NOT NULL AND customer_name IS NOT NULL
      AND customer_email IS NOT NULL)
  WHERE rn = 1),
star AS (
  SELECT dc.customer_id, dv.provider_id, dp.product_type, dp.product_price,
         fo.order_status, strftime(fo.order_created_date, '%Y-%m') AS report_period,
         (fo.order_completion_date - fo.order_created_date) AS days
  FROM fo
  JOIN dp USING (product_name, product_description, product_price)
  JOIN dv USING (provider_name, provider_email)
  JOIN dc USING (customer_name, customer_email))
"""
)

CURRENT_ORDERS_SQL = "WITH " + CURRENT_STATE_CTES + """
SELECT order_id, source_system, product_id, provider_id, customer_id, order_created_date,
       order_completion_date, order_status, landed_at
FROM o
"""

CONFORMED_SOURCES_SQL = "WITH " + CURRENT_STATE_CTES + """
SELECT * EXCLUDE (landed_at) FROM conf
"""

ORDER_STATUS_MIX_SQL = "WITH " + CURRENT_STATE_CTES + """
SELECT source_system, strftime(order_created_date, '%Y-%m') AS created_month, order_status,
       count(*)::BIGINT AS orders
FROM o GROUP BY ALL
"""

UNMATCHED_ORDERS_SQL = "WITH " + CURRENT_STATE_CTES + """
SELECT o.source_system, o.order_id,
  CASE WHEN p.product_id IS NULL THEN 'no product'
       WHEN v.provider_id IS NULL THEN 'no provider'
       WHEN c.customer_id IS NULL THEN 'no customer'
       ELSE 'incomplete key' END AS reason
FROM o
LEFT JOIN p ON p.source_system = o.source_system AND p.product_id = o.product_id
           AND p.provider_id = o.provider_id
LEFT JOIN v ON v.source_system = o.source_system AND v.provider_id = o.provider_id
LEFT JOIN c ON c.source_system = o.source_system AND c.customer_id = o.customer_id
WHERE p.product_id IS NULL OR v.provider_id IS NULL OR c.customer_id IS NULL
   OR v.provider_name IS NULL OR v.provider_email IS NULL
   OR c.customer_name IS NULL OR c.customer_email IS NULL
   OR p.product_name IS NULL OR p.product_description IS NULL OR p.product_price IS NULL
"""

CUSTOMER_REPORT_SQL = "WITH " + WAREHOUSE_CTES + """,
metrics AS (
  SELECT customer_id, report_period,
         sum(product_price) AS money,
         (sum(product_price * 100))::HUGEINT AS cents,
         count(*) AS n,
         quantile_cont(days, 0.5) AS median_days,
         count(*) FILTER (WHERE order_status = 'created') AS created,
         count(*) FILTER (WHERE order_status = 'in progress') AS in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS delivery,
         count(*) FILTER (WHERE order_status = 'done') AS done,
         count(*) FILTER (WHERE order_status IS NOT NULL AND order_status <> 'done') AS not_done
  FROM star GROUP BY customer_id, report_period),
cat AS (
  SELECT customer_id, report_period, product_type FROM (
    SELECT customer_id, report_period, product_type, row_number() OVER (
      PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM star WHERE product_type IS NOT NULL GROUP BY customer_id, report_period, product_type)
  WHERE rn = 1),
prov AS (
  SELECT customer_id, provider_id FROM (
    SELECT customer_id, provider_id, row_number() OVER (
      PARTITION BY customer_id ORDER BY count(*) DESC, provider_id) AS rn
    FROM star GROUP BY customer_id, provider_id)
  WHERE rn = 1),
rows_ AS (
  SELECT m.customer_id, dc.customer_name, dc.customer_address, dc.customer_birthday,
         dc.customer_email,
         m.money::DECIMAL(15,2) AS customer_money,
         round(m.money * 0.15)::BIGINT AS shop_money,
         m.n::BIGINT AS count_order,
         ((((2 * m.cents * 10000 + m.n) // (2 * m.n)) * 2 + 10000) // 20000)::DECIMAL(38,0)
           * 0.01 AS avg_cents,
         m.median_days, cat.product_type AS top_product_category,
         prov.provider_id AS top_provider_id,
         m.created, m.in_progress, m.delivery, m.done, m.not_done, m.report_period
  FROM metrics m
  JOIN dc USING (customer_id)
  LEFT JOIN cat USING (customer_id, report_period)
  LEFT JOIN prov USING (customer_id))
SELECT row_number() OVER (ORDER BY customer_id, report_period)::BIGINT AS id,
       customer_id::BIGINT AS customer_id, customer_name, customer_address, customer_birthday,
       customer_email, customer_money, shop_money, count_order,
       avg_cents::DECIMAL(10,2) AS avg_price_order,
       round(median_days, 1)::DECIMAL(10,1) AS median_time_order_completed,
       top_product_category, top_provider_id::BIGINT AS top_provider_id,
       created::BIGINT AS count_order_created, in_progress::BIGINT AS count_order_in_progress,
       delivery::BIGINT AS count_order_delivery, done::BIGINT AS count_order_done,
       not_done::BIGINT AS count_order_not_done, report_period
FROM rows_
"""
