SELECT
    county_or_parish,
    count(*) AS sold_records,
    round_even(median(close_price) * 1e3, 0) / 1e3 AS median_close_price,
    round_even(median(original_list_price) * 1e3, 0) / 1e3 AS median_original_list_price,
    round_even(median(price_ratio) * 1e3, 0) / 1e3 AS median_price_ratio,
    round_even(median(price_per_sq_ft) * 1e3, 0) / 1e3 AS median_price_per_sq_ft,
    round_even(median(days_on_market) * 1e3, 0) / 1e3 AS median_days_on_market,
    round_even(median(listing_to_contract_days) * 1e3, 0) / 1e3 AS median_listing_to_contract_days,
    round_even(median(contract_to_close_days) * 1e3, 0) / 1e3 AS median_contract_to_close_days,
    count(DISTINCT district_name) AS unified_districts_represented,
    round_even(count(district_name) / count(*) * 100 * 1e3, 0) / 1e3 AS district_match_percent,
    row_number() OVER (ORDER BY count(*) DESC, county_or_parish NULLS LAST) AS size_rank
FROM enriched_sales
GROUP BY county_or_parish
