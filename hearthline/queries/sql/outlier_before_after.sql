SELECT
    unnest(['Dataset rows', 'Median close_price', 'Median living_area', 'Median days_on_market']) AS metric,
    unnest((
        SELECT [count(*), median(close_price), median(living_area), median(days_on_market)] FROM cleaned_sales
    )) AS before_filtering,
    unnest((
        SELECT [count(*), median(close_price), median(living_area), median(days_on_market)] FROM analysis_set
    )) AS after_filtering
