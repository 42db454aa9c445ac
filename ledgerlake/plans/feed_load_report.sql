-- One row per feed and file load.
SELECT 'customers' AS feed, source_file, ingest_ts, count(*) AS rows, max(rownum_in_file) AS max_rownum FROM raw_customers GROUP BY ALL
UNION ALL SELECT 'accounts', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_accounts GROUP BY ALL
UNION ALL SELECT 'merchants', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_merchants GROUP BY ALL
UNION ALL SELECT 'branches', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_branches GROUP BY ALL
UNION ALL SELECT 'geos', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_geos GROUP BY ALL
UNION ALL SELECT 'transactions', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_transactions GROUP BY ALL
UNION ALL SELECT 'logins', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_logins GROUP BY ALL
UNION ALL SELECT 'devices', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_devices GROUP BY ALL
UNION ALL SELECT 'sanctions', source_file, ingest_ts, count(*), max(rownum_in_file) FROM raw_sanctions GROUP BY ALL
