-- Files landed under more than one load time.
WITH loads AS (
  SELECT 'customers' AS feed, source_file, ingest_ts FROM raw_customers
  UNION ALL SELECT 'accounts', source_file, ingest_ts FROM raw_accounts
  UNION ALL SELECT 'merchants', source_file, ingest_ts FROM raw_merchants
  UNION ALL SELECT 'branches', source_file, ingest_ts FROM raw_branches
  UNION ALL SELECT 'geos', source_file, ingest_ts FROM raw_geos
  UNION ALL SELECT 'transactions', source_file, ingest_ts FROM raw_transactions
  UNION ALL SELECT 'logins', source_file, ingest_ts FROM raw_logins
  UNION ALL SELECT 'devices', source_file, ingest_ts FROM raw_devices
  UNION ALL SELECT 'sanctions', source_file, ingest_ts FROM raw_sanctions)
SELECT feed, source_file, count(DISTINCT ingest_ts) AS loads, count(*) AS rows,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM loads GROUP BY feed, source_file HAVING count(DISTINCT ingest_ts) > 1
