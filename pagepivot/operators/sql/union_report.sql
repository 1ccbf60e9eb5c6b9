-- uses: menu_report, main_report
SELECT * FROM menu_report UNION ALL SELECT * FROM main_report
