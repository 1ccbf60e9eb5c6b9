-- uses: main_report_by_setting
SELECT * EXCLUDE (with_options) FROM main_report_by_setting WHERE NOT with_options
