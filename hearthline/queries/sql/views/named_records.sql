-- The records of those files, without a fallback file's trailing columns.
SELECT line_id, file_id, map(kept_columns, map_values(record)[:len(kept_columns)]) AS record
FROM named_files JOIN parsed_lines USING (file_id)
