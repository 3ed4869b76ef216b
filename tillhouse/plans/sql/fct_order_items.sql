SELECT * EXCLUDE (load_date) FROM priced_lines
