-- uses: menu_working_rows
SELECT DISTINCT url, insert_time, class_name, label FROM menu_working_rows WHERE label IS NOT NULL
