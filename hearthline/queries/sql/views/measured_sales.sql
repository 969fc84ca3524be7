WITH typed_records AS (SELECT * FROM typed_sales)
{{add_flags_and_metrics}}
