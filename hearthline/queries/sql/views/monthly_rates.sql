SELECT strftime(rate_date, '%Y-%m') AS year_month, round_even(avg(rate) * 1e3, 0) / 1e3 AS rate_30yr_fixed
FROM rate_observations
GROUP BY ALL
