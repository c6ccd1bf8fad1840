WITH treated AS (
    SELECT *, CASE WHEN date '2026-03-16' - date_saisie > 180 AND contains(stagiaire_email, '@')
                   THEN left(sha256(stagiaire_email), 12) END AS pseudonym
    FROM db_feedbacks
),
verdict AS (
    SELECT count(*) = 0 AS allowed
    FROM treated t JOIN db_feedbacks f USING (session_id, date_saisie)
    WHERE t.pseudonym = f.stagiaire_email
)
SELECT id, session_id,
       coalesce(CASE WHEN (SELECT allowed FROM verdict) THEN pseudonym END, stagiaire_email) AS stagiaire_email,
       date_saisie, note_globale,
       CASE WHEN date '2026-03-16' - date_saisie <= 30 OR NOT (SELECT allowed FROM verdict)
            THEN commentaire END AS commentaire,
       source_csv, created_at
FROM treated
