WITH aged AS (
    SELECT
        county_or_parish,
        standard_status,
        floor(epoch(
            IF(standard_status IN ('Active', 'Pending'), TIMESTAMP '2026-07-01', contract_status_change_date)
            - listing_contract_date
        ) / 86400)::BIGINT AS age_days
    FROM current_listings
), steps AS (
    SELECT
        county_or_parish,
        age_days,
        (
            SELECT count(*) FROM aged other
            WHERE other.county_or_parish IS NOT DISTINCT FROM aged.county_or_parish AND other.age_days >= aged.age_days
        ) AS at_risk,
        count(*) AS sold_count
    FROM aged
    WHERE standard_status = 'Closed' AND age_days >= 0
    GROUP BY county_or_parish, age_days
)
SELECT *, product(1 - sold_count / at_risk) OVER (PARTITION BY county_or_parish ORDER BY age_days) AS unsold_share
FROM steps
