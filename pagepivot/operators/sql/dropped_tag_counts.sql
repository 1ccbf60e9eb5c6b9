-- uses: body_tags
SELECT capture_id, tag,
       len(list_filter(tags, lambda token: token = tag)) AS opened,
       len(list_filter(tags, lambda token: token = '/' || tag)) AS closed
FROM (SELECT capture_id, tags, unnest(formatting) AS tag FROM body_tags)
