-- The place of each stored path in natural order, comparing it as pairs of text and number.
SELECT xpath, row_number() OVER (ORDER BY pieces, xpath) AS place
FROM (SELECT xpath,
             list_transform(regexp_extract_all(xpath, '\D*\d+|\D+'), lambda piece: {
                 'text': regexp_extract(piece, '^\D*'),
                 'number': coalesce(try_cast(regexp_extract(piece, '\d+') AS HUGEINT), -1)}) AS pieces
      FROM (SELECT DISTINCT xpath FROM page_attributes))
