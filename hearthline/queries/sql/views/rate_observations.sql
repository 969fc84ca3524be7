SELECT
    try_cast(regexp_extract(observation_date, {{date_pattern}}, 1) AS TIMESTAMP) AS rate_date,
    nullif(nullif(try_cast(regexp_extract(rate_percent, {{number_pattern}}, 1) AS DOUBLE), 'inf'), '-inf') AS rate
FROM weekly_rates
WHERE year(rate_date) BETWEEN 1678 AND 2261 AND rate IS NOT NULL
