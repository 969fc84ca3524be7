-- The raw sold records whose property type is residential in any case and padding.
SELECT * FROM sold_records
WHERE lower(regexp_replace(property_type, {{padding_pattern}}, '', 'g')) = 'residential'
