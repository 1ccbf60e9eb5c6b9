-- uses: body_tags
SELECT capture_id, comments, len(tags) AS body_tokens, len(kept) AS kept_tokens,
       coalesce(array_to_string(kept, ' '), '') AS tokens
FROM (SELECT *, list_filter(tags, lambda tag: NOT list_contains(formatting, ltrim(tag, '/'))) AS kept
      FROM body_tags)
