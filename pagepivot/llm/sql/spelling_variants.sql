WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[a-zÀ-ÿ]+')) AS word
          FROM documents)
    GROUP BY word HAVING n >= 3 AND length(word) >= 5
), shortened AS (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), deletions AS (
    SELECT shortened.word, rest AS other FROM shortened JOIN words ON words.word = rest
), near AS (
    SELECT word, other FROM deletions
    UNION SELECT other, word FROM deletions
    UNION SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest)
          WHERE a.word <> b.word
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS most
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, IF(most >= 2 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           IF(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains (word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT chains.word, onward, form FROM chains JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
