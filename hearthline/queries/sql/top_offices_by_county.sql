SELECT
    county_or_parish,
    row_number() OVER (PARTITION BY county_or_parish ORDER BY count(*) DESC, office) AS office_rank,
    office,
    count(*) AS sold_records,
    sum(close_price) AS dollar_volume,
    count(*) / county_sales * 100 AS share_percent
FROM (
    SELECT
        *,
        lower(regexp_replace(list_office_name, {{padding_pattern}}, '', 'g')) AS office,
        count(*) OVER (PARTITION BY county_or_parish) AS county_sales
    FROM cleaned_sales
)
WHERE office <> ''
GROUP BY county_or_parish, office, county_sales
QUALIFY office_rank <= 10
