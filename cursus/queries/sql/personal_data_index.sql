WITH held AS (
    SELECT 'trainee' AS kind, id, session_id, email FROM db_stagiaires
    UNION ALL SELECT 'clear', id, session_id, stagiaire_email FROM db_feedbacks
),
spellings AS (
    SELECT *, regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS spelling
    FROM held
    WHERE contains(email, '@')
),
found AS (
    SELECT lower(spelling) AS address, kind, id, session_id FROM spellings
    UNION
    SELECT lower(spelling), 'linked', f.id, f.session_id
    FROM (SELECT DISTINCT spelling FROM spellings) JOIN db_feedbacks f ON stagiaire_email = left(sha256(spelling), 12)
)
SELECT address, count(*) FILTER (kind = 'trainee') AS nb_trainee_rows,
       count(*) FILTER (kind = 'clear') AS nb_clear_feedbacks, count(*) FILTER (kind = 'linked') AS nb_linked_feedbacks,
       count(DISTINCT session_id) AS nb_sessions
FROM found
GROUP BY address
