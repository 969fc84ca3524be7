SELECT * FROM rated_records
