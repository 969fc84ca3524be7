WITH raw_records AS (SELECT * FROM listing_records)
{{read_dates_and_numbers}}
