WITH sales AS (SELECT *, county_or_parish AS segment FROM cleaned_sales)
{{flag_outliers}}
