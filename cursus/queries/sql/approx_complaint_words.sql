WITH complaints AS (SELECT id, commentaire FROM db_feedbacks WHERE note_globale IN (1, 2) AND commentaire IS NOT NULL),
words AS (SELECT id, unnest(regexp_extract_all(lower(commentaire), '[\pL\pM]+')) AS word FROM complaints)
SELECT word, count(DISTINCT id) AS nb_comments
FROM words
WHERE length(word) >= 5
GROUP BY word
HAVING nb_comments * 50 >= (SELECT count(*) FROM complaints)
