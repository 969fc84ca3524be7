-- The files whose name makes them a month's extract, with the columns that count.
SELECT
    file_id, file_name, dataset, extract_month, from_fallback,
    string_split(header_line, ',') AS header,
    CASE WHEN from_fallback THEN header[:-3] ELSE header END AS kept_columns
FROM (
    SELECT
        *,
        lower(regexp_extract(file_name, '^[A-Za-z]+')) AS dataset,
        regexp_extract(file_name, '\d{6}') AS extract_month,
        contains(file_name, '_filled') AS from_fallback
    FROM extract_files
    WHERE regexp_full_match(file_name, '(Listing\d{6}|Sold\d{6}(_filled)?)\.csv')
)
JOIN feed_months USING (extract_month)
