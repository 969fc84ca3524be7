SELECT
    'PropertyType cleaned with strip().lower() == ''residential''' AS filter_applied,
    count(*) AS rows_before_filter,
    count(kept.row_id) AS rows_after_filter,
    rows_before_filter - rows_after_filter AS rows_removed,
    count(*) FILTER (sold_records.property_type = 'Residential') AS rows_exact_match,
    32::BIGINT AS columns_before_filter,
    32::BIGINT AS columns_after_filter
FROM sold_records LEFT JOIN lenient_residential AS kept ON kept.row_id = sold_records.row_id
