-- uses: clean_rows_by_setting
SELECT * EXCLUDE (with_options) FROM clean_rows_by_setting WHERE NOT with_options
