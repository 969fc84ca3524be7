-- Every value of the 32 delivered columns, nulls too.
SELECT * FROM sold_records
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_month))))
