WITH said AS (
    SELECT id, session_id, lower(unnest(regexp_extract_all(commentaire, '[\pL\pM]+'))) AS word FROM db_feedbacks
),
named AS (SELECT session_id, lower(unnest(regexp_extract_all(prenom, '[\pL\pM]+'))) AS word FROM db_stagiaires),
marked AS (
    SELECT *, CASE WHEN id IN (SELECT id FROM said WHERE word = 'manager') THEN 'manager'
                   WHEN id IN (SELECT id FROM said SEMI JOIN named USING (session_id, word)) THEN 'first_name'
              END AS reason
    FROM db_feedbacks
    WHERE commentaire IS NOT NULL
)
SELECT id, reason, CASE WHEN reason IS NULL OR date '2026-03-16' - date_saisie <= 30 THEN commentaire END AS commentaire
FROM marked
