-- Each report row once per link in its href cell.
SELECT * FROM (SELECT *, unnest(string_split(href, '||')) AS link FROM report_history) WHERE link <> ''
