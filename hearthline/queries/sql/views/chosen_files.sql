SELECT * FROM named_files QUALIFY row_number() OVER (PARTITION BY dataset, extract_month ORDER BY from_fallback) = 1
