SELECT dataset, coalesce(year_month, 'NaT') AS year_month, count(*) AS unmatched_rows
FROM rated_records
WHERE rate_30yr_fixed IS NULL
GROUP BY ALL
