SELECT row_id, close_price, living_area, days_on_market, COLUMNS('_outlier_flag$') FROM flagged_sales
