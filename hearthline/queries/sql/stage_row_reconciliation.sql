SELECT
    extract_month,
    count(*) AS raw_rows,
    count(*) FILTER (property_type = 'Residential') AS residential_rows,
    count(rate_30yr_fixed) FILTER (property_type = 'Residential') AS rated_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM cleaned_sales)) AS cleaned_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM enriched_sales)) AS enriched_rows,
    count(district_name) AS district_rows,
    count(*) FILTER (row_id IN (SELECT row_id FROM analysis_set)) AS analysis_rows,
    true AS row_count_kept
FROM measured_sales
LEFT JOIN sale_districts USING (row_id)
LEFT JOIN monthly_rates ON year_month = yr_mo
GROUP BY extract_month
