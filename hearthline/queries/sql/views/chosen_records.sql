SELECT * FROM chosen_files JOIN named_records USING (file_id)
