WITH marked AS (
    SELECT *, session_id IN (SELECT id FROM db_sessions WHERE date '2026-03-16' - date_fin > 180) AS due
    FROM db_feedbacks
)
SELECT id, session_id,
       CASE WHEN due AND contains(stagiaire_email, '@') THEN left(sha256(stagiaire_email), 12)
            ELSE stagiaire_email END AS stagiaire_email,
       CASE WHEN NOT due THEN commentaire END AS commentaire, due
FROM marked
