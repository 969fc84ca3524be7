-- `raw_records` with their date and number columns read from text.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(number|date):')),
    CASE WHEN isfinite(COLUMNS('^number:(.*)')) THEN COLUMNS('^number:(.*)') END AS '\1',
    CASE WHEN year(COLUMNS('^date:(.*)')) BETWEEN 1678 AND 2261 THEN COLUMNS('^date:(.*)') END AS '\1'
FROM (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(
            name, '_date$|_price$|^living_area|^lot_size|^bedrooms|^bathrooms|^days_on|^year_built|itude$'
        )),
        try_cast(regexp_extract(
            COLUMNS('^(.*_price|living_area|lot_size.*|bedrooms.*|bathrooms.*|days_on.*|year_built|.*itude)$'),
            {{number_pattern}}, 1
        ) AS DOUBLE) AS 'number:\1',
        try_cast(regexp_extract(
            COLUMNS('^(.*_date)$'),
            {{date_pattern}}, 1
        ) AS TIMESTAMP) AS 'date:\1'
    FROM raw_records
)
