SELECT ingest_ts, source_file, rownum_in_file,
  CASE WHEN (phone IS NULL OR phone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) THEN NULL
       WHEN regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '1[0-9]{10}') THEN '+' || regexp_replace(phone, '[^0-9]', '', 'g')
       WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace(phone, '[^0-9]', '', 'g')
  END AS phone
FROM raw_customers
