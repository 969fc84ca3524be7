SELECT column_name, dtype FROM column_types
