-- Each capture's tags between its body tags, in lower case, and its number of comments.
WITH tagged AS (
    SELECT capture_id,
           len(regexp_extract_all(coalesce(html, ''), '(?s)<!--.*?-->')) AS comments,
           list_transform(
               regexp_extract_all(
                   regexp_replace(coalesce(html, ''), '(?s)<!--.*?-->', '', 'g'), '<(/?\w+)', 1),
               lambda tag: lower(tag)) AS tags
    FROM page_captures
), opened AS (
    SELECT * REPLACE (tags[coalesce(list_position(tags, 'body'), 0) + 1:] AS tags) FROM tagged
)
SELECT * REPLACE (tags[:coalesce(list_position(tags, '/body') - 1, len(tags))] AS tags),
       string_split('area b bgsound blockquote br button em embed font hr i input link map '
                    || 'noscript pre script strong sub sup td th time tr u', ' ') AS formatting
FROM opened
