SELECT
    row_id, listing_contract_date, purchase_contract_date, close_date,
    listing_after_close_flag, purchase_after_close_flag, negative_timeline_flag
FROM measured_sales
