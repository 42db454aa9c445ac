-- White space is Python's str.isspace() set; null markers are matched exactly on the text as landed.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w)
SELECT ingest_ts, source_file, rownum_in_file,
  CASE WHEN NOT (zip IS NULL OR zip IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND regexp_matches(trim(zip, (SELECT w FROM ws)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(zip, (SELECT w FROM ws)) AS INTEGER) END AS zip,
  NOT (zip IS NULL OR zip IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AND (CASE WHEN regexp_matches(trim(zip, (SELECT w FROM ws)), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(zip, (SELECT w FROM ws)) AS INTEGER) END) IS NULL AS bad
FROM raw_customers
