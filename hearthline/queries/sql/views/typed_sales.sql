WITH raw_records AS (SELECT * FROM sold_records)
{{read_dates_and_numbers}}
