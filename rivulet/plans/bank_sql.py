"""SQL statements (DuckDB dialect) for the bank feed jobs, over views named after
the landed feed tables. Written independently of the DataFrame code."""

KEY_VIOLATIONS_SQL = """
WITH keyed AS (
  SELECT 'clients' AS feed, batch_date, 'primary key' AS constraint_kind,
         CASE WHEN client_id IS NULL THEN NULL ELSE client_id::VARCHAR END AS key_value
  FROM bank_clients
  UNION ALL
  SELECT 'clients', batch_date, 'unique', client_email FROM bank_clients
  WHERE client_email IS NOT NULL
  UNION ALL
  SELECT 'securities', batch_date, 'primary key',
         CASE WHEN security_id IS NULL THEN NULL ELSE security_id::VARCHAR END
  FROM bank_securities
  UNION ALL
  SELECT 'trades', batch_date, 'primary key',
         CASE WHEN client_id IS NULL OR security_id IS NULL OR transaction_date IS NULL THEN NULL
              ELSE client_id::VARCHAR || '|' || security_id::VARCHAR || '|'
                   || strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f') END
  FROM security_trades
  UNION ALL
  SELECT 'transfers', batch_date, 'primary key',
         CASE WHEN client_id IS NULL OR transaction_id IS NULL OR transaction_date IS NULL THEN NULL
              ELSE client_id::VARCHAR || '|' || transaction_id::VARCHAR || '|'
                   || strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f') END
  FROM bank_transfers)
SELECT feed, batch_date, constraint_kind, key_value, count(*)::BIGINT AS rows
FROM keyed
GROUP BY feed, batch_date, constraint_kind, key_value
HAVING count(*) > 1 OR key_value IS NULL
"""

MISSING_VALUES_SQL = """
SELECT 'clients' AS feed, col AS column_name, nulls::BIGINT AS null_rows, total::BIGINT AS total_rows
FROM (
  SELECT count(*) AS total,
         count(*) - count(client_id) AS client_id, count(*) - count(client_name) AS client_name,
         count(*) - count(client_email) AS client_email, count(*) - count(client_phone) AS client_phone,
         count(*) - count(client_address) AS client_address
  FROM bank_clients)
UNPIVOT (nulls FOR col IN (client_id, client_name, client_email, client_phone, client_address))
UNION ALL
SELECT 'securities', col, nulls::BIGINT, total::BIGINT FROM (
  SELECT count(*) AS total,
         count(*) - count(security_id) AS security_id, count(*) - count(security_name) AS security_name,
         count(*) - count(security_type) AS security_type, count(*) - count(market) AS market
  FROM bank_securities)
UNPIVOT (nulls FOR col IN (security_id, security_name, security_type, market))
UNION ALL
SELECT 'trades', col, nulls::BIGINT, total::BIGINT FROM (
  SELECT count(*) AS total,
         count(*) - count(client_id) AS client_id, count(*) - count(security_id) AS security_id,
         count(*) - count(transaction_date) AS transaction_date,
         count(*) - count(transaction_type) AS transaction_type,
         count(*) - count(quantity) AS quantity, count(*) - count(currency) AS currency,
         count(*) - count(price) AS price
  FROM security_trades)
UNPIVOT (nulls FOR col IN (client_id, security_id, transaction_date, transaction_type, quantity,
                          currency, price))
UNION ALL
SELECT 'transfers', col, nulls::BIGINT, total::BIGINT FROM (
  SELECT count(*) AS total,
         count(*) - count(client_id) AS client_id, count(*) - count(transaction_id) AS transaction_id,
         count(*) - count(transaction_date) AS transaction_date,
         count(*) - count(transaction_type) AS transaction_type,
         count(*) - count(account_number) AS account_number,
         count(*) - count(currency) AS currency, count(*) - count(amount) AS amount
  FROM bank_transfers)
UNPIVOT (nulls FOR col IN (client_id, transaction_id, transaction_date, transaction_type,
                          account_number, currency, amount))
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'trades' AS feed, 'client' AS missing_parent, client_id, security_id AS ref_id,
       transaction_date, batch_date
FROM security_trades t
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = t.client_id)
UNION ALL
SELECT 'trades', 'security', client_id, security_id, transaction_date, batch_date
FROM security_trades t
WHERE security_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_securities s WHERE s.security_id = t.security_id)
UNION ALL
SELECT 'transfers', 'client', client_id, transaction_id, transaction_date, batch_date
FROM bank_transfers t
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = t.client_id)
"""

_LENGTH_PARTS = [
    ("clients", "bank_clients", "client_name", 40),
    ("clients", "bank_clients", "client_email", 40),
    ("clients", "bank_clients", "client_phone", 40),
    ("clients", "bank_clients", "client_address", 80),
    ("securities", "bank_securities", "security_name", 40),
    ("securities", "bank_securities", "security_type", 10),
    ("securities", "bank_securities", "market", 10),
    ("trades", "security_trades", "transaction_type", 5),
    ("trades", "security_trades", "currency", 3),
    ("transfers", "bank_transfers", "transaction_type", 20),
    ("transfers", "bank_transfers", "account_number", 22),
    ("transfers", "bank_transfers", "currency", 3),
]

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{col}' AS column_name, {col} AS value, "
    f"length({col})::INTEGER AS value_length, {n} AS max_length, count(*)::BIGINT AS rows "
    f"FROM {table} WHERE length({col}) > {n} GROUP BY {col}"
    for feed, table, col, n in _LENGTH_PARTS
)

QUARANTINE_SQL = """
WITH cf AS (SELECT client_id, min(batch_date) AS since FROM bank_clients GROUP BY client_id),
sf AS (SELECT security_id, min(batch_date) AS since FROM bank_securities GROUP BY security_id),
r AS (
  SELECT 'clients' AS feed, batch_date,
    CASE WHEN client_id IS NULL OR client_name IS NULL OR client_email IS NULL
              OR client_phone IS NULL OR client_address IS NULL THEN 'null'
         WHEN length(client_name) > 40 OR length(client_email) > 40 OR length(client_phone) > 40
              OR length(client_address) > 80 THEN 'length' END AS reason
  FROM bank_clients
  UNION ALL
  SELECT 'securities', batch_date,
    CASE WHEN security_id IS NULL OR security_name IS NULL OR security_type IS NULL
              OR market IS NULL THEN 'null'
         WHEN length(security_name) > 40 OR length(security_type) > 10 OR length(market) > 10
              THEN 'length' END
  FROM bank_securities
  UNION ALL
  SELECT 'trades', t.batch_date,
    CASE WHEN t.client_id IS NULL OR t.security_id IS NULL OR transaction_date IS NULL
              OR transaction_type IS NULL OR quantity IS NULL OR currency IS NULL
              OR price IS NULL THEN 'null'
         WHEN length(transaction_type) > 5 OR length(currency) > 3 THEN 'length'
         WHEN cf.since IS NULL OR cf.since > t.batch_date OR sf.since IS NULL
              OR sf.since > t.batch_date THEN 'orphan' END
  FROM security_trades t
  LEFT JOIN cf ON cf.client_id = t.client_id
  LEFT JOIN sf ON sf.security_id = t.security_id
  UNION ALL
  SELECT 'transfers', t.batch_date,
    CASE WHEN t.client_id IS NULL OR transaction_id IS NULL OR transaction_date IS NULL
              OR transaction_type IS NULL OR account_number IS NULL OR currency IS NULL
              OR amount IS NULL THEN 'null'
         WHEN length(transaction_type) > 20 OR length(account_number) > 22
              OR length(currency) > 3 THEN 'length'
         WHEN cf.since IS NULL OR cf.since > t.batch_date THEN 'orphan' END
  FROM bank_transfers t
  LEFT JOIN cf ON cf.client_id = t.client_id)
SELECT feed, batch_date, reason, count(*)::BIGINT AS rows
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

NEW_STAGED_ROWS_SQL = """
SELECT min(batch_date) AS batch_date, client_id, client_name, client_email, client_phone,
       client_address
FROM bank_clients
GROUP BY client_id, client_name, client_email, client_phone, client_address
"""

UPSERT_CLIENTS_SQL = """
SELECT client_id, client_name, client_email, client_phone, client_address,
       batch_date::TIMESTAMP AS updated_at, 'a' AS status
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY client_id
    ORDER BY batch_date DESC, client_name DESC NULLS LAST, client_email DESC NULLS LAST,
             client_phone DESC NULLS LAST, client_address DESC NULLS LAST) AS rn
  FROM bank_clients)
WHERE rn = 1
"""

UPSERT_SECURITIES_SQL = """
SELECT security_id, security_name, security_type, market,
       batch_date::TIMESTAMP AS updated_at, 'a' AS status
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY security_id
    ORDER BY batch_date DESC, security_name DESC NULLS LAST, security_type DESC NULLS LAST,
             market DESC NULLS LAST) AS rn
  FROM bank_securities)
WHERE rn = 1
"""

APPLY_COLUMN_UPDATES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY client_id, batch_date >= DATE '2024-07-01'
    ORDER BY batch_date DESC, client_name DESC NULLS LAST, client_email DESC NULLS LAST,
             client_phone DESC NULLS LAST, client_address DESC NULLS LAST) AS rn
  FROM bank_clients),
t AS (SELECT * FROM ranked WHERE rn = 1 AND batch_date < DATE '2024-07-01'),
u AS (SELECT * FROM ranked WHERE rn = 1 AND batch_date >= DATE '2024-07-01')
SELECT t.client_id, t.client_name, t.client_email,
       CASE WHEN u.client_id IS NULL THEN t.client_phone ELSE u.client_phone END AS client_phone,
       CASE WHEN u.client_id IS NULL THEN t.client_address ELSE u.client_address END AS client_address,
       coalesce(u.batch_date, t.batch_date)::TIMESTAMP AS updated_at
FROM t LEFT JOIN u ON u.client_id = t.client_id
"""

TRADES_ASSIGN_IDS_SQL = """
SELECT row_number() OVER (
         ORDER BY batch_date NULLS FIRST, transaction_date NULLS FIRST, client_id NULLS FIRST,
                  security_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
                  currency NULLS FIRST, transaction_type NULLS FIRST)::BIGINT
         AS security_transaction_id,
       client_id, security_id, transaction_date, transaction_type, quantity, currency, price,
       batch_date
FROM security_trades
"""

EVOLVE_TRADES_SQL = """
SELECT *, batch_date::TIMESTAMP AS updated_at, 'a' AS status FROM security_trades
"""

TRANSFER_HISTORY_SQL = """
SELECT client_id, transaction_id, transaction_date, transaction_type, account_number, currency,
       amount, last_batch::TIMESTAMP AS updated_at,
       CASE WHEN batch_date = last_batch THEN 'a' ELSE 'D' END AS status
FROM (SELECT *, max(batch_date) OVER (PARTITION BY client_id, transaction_id, transaction_date)
        AS last_batch FROM bank_transfers)
"""

TRANSFER_TOMBSTONE_SQL = """
SELECT client_id, transaction_id, transaction_date, transaction_type, account_number, currency,
       amount,
       CASE WHEN last_batch > first_batch THEN last_batch ELSE first_batch END::TIMESTAMP
         AS updated_at,
       CASE WHEN last_batch > first_batch THEN 'D' ELSE 'a' END AS status
FROM (SELECT *,
        min(batch_date) OVER (PARTITION BY client_id, transaction_id, transaction_date) AS first_batch,
        max(batch_date) OVER (PARTITION BY client_id, transaction_id, transaction_date) AS last_batch
      FROM bank_transfers)
WHERE batch_date = first_batch
"""

CLIENT_TRANSFERS_SQL = """
SELECT * FROM bank_transfers WHERE client_id = 1
"""

STAGE_TRADES_SQL = """
SELECT row_number() OVER (ORDER BY transaction_date, client_id, security_id)::BIGINT
         AS security_transaction_id,
       client_id, security_id, transaction_date, transaction_type, quantity, currency, price,
       batch_date::TIMESTAMP AS updated_at
FROM security_trades
WHERE batch_date = (SELECT max(batch_date) FROM security_trades)
"""

TRADE_TOMBSTONE_SQL = """
SELECT client_id, security_id, transaction_date, transaction_type, quantity, currency, price,
       last_batch::TIMESTAMP AS updated_at,
       CASE WHEN last_batch > first_batch THEN 'D' ELSE 'a' END AS status
FROM (SELECT *,
        min(batch_date) OVER (PARTITION BY client_id, security_id, transaction_date) AS first_batch,
        max(batch_date) OVER (PARTITION BY client_id, security_id, transaction_date) AS last_batch
      FROM security_trades)
WHERE batch_date = first_batch
"""

CLIENT_POSITIONS_SQL = f"""
WITH active AS (
  SELECT DISTINCT client_id, security_id, transaction_date, lower(transaction_type) AS side,
         transaction_type, coalesce(quantity, 0) AS units, quantity, currency, price
  FROM (SELECT *, max(batch_date) OVER (PARTITION BY client_id, security_id, transaction_date) AS last_batch
        FROM security_trades)
  WHERE batch_date = last_batch),
held AS (
  SELECT client_id, security_id,
         coalesce(sum(units) FILTER (side = 'buy'), 0) AS bought,
         coalesce(sum(units) FILTER (side = 'sell'), 0) AS sold,
         max(transaction_date) AS last_trade
  FROM active WHERE side IN ('buy', 'sell') GROUP BY ALL)
SELECT h.client_id, c.client_name, h.security_id, s.security_name, s.market,
       bought, sold, bought - sold AS position, last_trade
FROM held h
LEFT JOIN ({UPSERT_CLIENTS_SQL}) c ON c.client_id = h.client_id
LEFT JOIN ({UPSERT_SECURITIES_SQL}) s ON s.security_id = h.security_id
"""
