SELECT range AS month_start, strftime(range, '%Y%m') AS extract_month
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)
