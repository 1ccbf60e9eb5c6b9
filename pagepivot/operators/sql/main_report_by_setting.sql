-- The main report, under the default settings and under the two options.
-- uses: working_rows_by_setting
SELECT with_options, url, insert_time, pivot_class, group_lv2, key_gp2,
       string_agg(IF(datatype = 'href', value || '||', ''), '' ORDER BY row_key, heading_key) AS href,
       string_agg(IF(datatype = 'text', value || '||', ''), '' ORDER BY row_key, heading_key) AS text
FROM working_rows_by_setting
GROUP BY ALL
