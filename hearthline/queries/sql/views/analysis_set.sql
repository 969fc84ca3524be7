SELECT * FROM cleaned_sales
WHERE row_id NOT IN (
    SELECT row_id FROM fenced_values JOIN fences USING (field_name)
    WHERE field_value NOT BETWEEN lower_bound AND upper_bound
)
