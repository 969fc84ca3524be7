-- Every delivered value under each way of reading it.
SELECT
    *,
    regexp_replace(text, {{padding_pattern}}, '', 'g') AS trimmed,
    nullif(nullif(try_cast(regexp_extract(text, {{number_pattern}}, 1) AS DOUBLE), 'inf'), '-inf') AS number,
    nullif(nullif(try_cast(regexp_extract(
        translate(text, '$,', ''), {{number_pattern}}, 1
    ) AS DOUBLE), 'inf'), '-inf') AS money,
    try_cast(regexp_extract(text, {{date_pattern}}, 1) AS TIMESTAMP) AS moment
FROM sold_cells
