WITH RECURSIVE mentions AS (
    SELECT row_id, unnest([
        ['key', listing_key],
        ['parcel', replace(parcel_number, '-', '')],
        ['address', lower(unparsed_address), postal_code[:5]]
    ]) AS identifier
    FROM (
        SELECT row_id, regexp_replace(
            COLUMNS('listing_key|parcel_number|unparsed_address|postal_code'),
            {{padding_pattern}}, '', 'g'
        ) AS '\0'
        FROM sold_records
    )
),
links AS (
    SELECT a.row_id AS member, b.row_id AS other
    FROM mentions AS a JOIN mentions AS b USING (identifier)
    WHERE list_bool_and([coalesce(part, '') <> '' FOR part IN identifier])
),
reached AS (
    SELECT row_id, row_id AS member FROM sold_records
    UNION
    SELECT row_id, other FROM reached JOIN links USING (member)
)
SELECT row_id, min(member) AS home_id, count(*) AS home_rows FROM reached GROUP BY row_id
