-- Cleaned ids on two or more landed rows, plus the null id, per feed.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
ids AS (
  SELECT 'customers' AS tbl, CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(customer_id, (SELECT w FROM ws))), '') END AS id FROM raw_customers
  UNION ALL SELECT 'accounts' AS tbl, CASE WHEN account_id IS NULL OR account_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(account_id, (SELECT w FROM ws))), '') END AS id FROM raw_accounts
  UNION ALL SELECT 'merchants' AS tbl, CASE WHEN merchant_id IS NULL OR merchant_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(merchant_id, (SELECT w FROM ws))), '') END AS id FROM raw_merchants
  UNION ALL SELECT 'branches' AS tbl, CASE WHEN branch_id IS NULL OR branch_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(branch_id, (SELECT w FROM ws))), '') END AS id FROM raw_branches
  UNION ALL SELECT 'geos' AS tbl, CASE WHEN geo_id IS NULL OR geo_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(geo_id, (SELECT w FROM ws))), '') END AS id FROM raw_geos
  UNION ALL SELECT 'transactions' AS tbl, CASE WHEN txn_id IS NULL OR txn_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(txn_id, (SELECT w FROM ws))), '') END AS id FROM raw_transactions
  UNION ALL SELECT 'logins' AS tbl, CASE WHEN login_id IS NULL OR login_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(login_id, (SELECT w FROM ws))), '') END AS id FROM raw_logins
  UNION ALL SELECT 'devices' AS tbl, CASE WHEN device_id IS NULL OR device_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(device_id, (SELECT w FROM ws))), '') END AS id FROM raw_devices
  UNION ALL SELECT 'sanctions' AS tbl, CASE WHEN sanction_id IS NULL OR sanction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nullif(upper(trim(sanction_id, (SELECT w FROM ws))), '') END AS id FROM raw_sanctions)
SELECT tbl AS "table", id, count(*) AS rows FROM ids GROUP BY tbl, id HAVING id IS NULL OR count(*) >= 2
