-- Reference ids holding at least 1% of their feed's rows (exact counts).
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
refs AS (
  SELECT 'transactions.merchant_id' AS col, CASE WHEN merchant_id IS NULL OR merchant_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(merchant_id, (SELECT w FROM ws))), '') END AS id, (SELECT count(*) FROM raw_transactions) AS total FROM raw_transactions
  UNION ALL SELECT 'transactions.src_account_id' AS col, CASE WHEN src_account_id IS NULL OR src_account_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(src_account_id, (SELECT w FROM ws))), '') END AS id, (SELECT count(*) FROM raw_transactions) AS total FROM raw_transactions
  UNION ALL SELECT 'logins.customer_id' AS col, CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(customer_id, (SELECT w FROM ws))), '') END AS id, (SELECT count(*) FROM raw_logins) AS total FROM raw_logins
  UNION ALL SELECT 'logins.device_id' AS col, CASE WHEN device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(device_id, (SELECT w FROM ws))), '') END AS id, (SELECT count(*) FROM raw_logins) AS total FROM raw_logins
  UNION ALL SELECT 'logins.geo_id' AS col, CASE WHEN geo_id IS NULL OR geo_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(geo_id, (SELECT w FROM ws))), '') END AS id, (SELECT count(*) FROM raw_logins) AS total FROM raw_logins)
SELECT col AS "column", id, count(*) AS est_rows, count(*) / any_value(total) AS share
FROM refs WHERE id IS NOT NULL GROUP BY col, id HAVING count(*) >= 0.01 * any_value(total)
