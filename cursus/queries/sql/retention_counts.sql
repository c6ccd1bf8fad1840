WITH marked AS (
    SELECT date_saisie,
           date '2026-03-16' - date_saisie > 30 AND commentaire IS NOT NULL AS comment_due,
           date '2026-03-16' - date_saisie > 180 AND contains(stagiaire_email, '@') AS email_due,
           EXISTS (SELECT 1 FROM db_feedbacks o
                   WHERE o.session_id = f.session_id AND o.date_saisie = f.date_saisie
                     AND o.stagiaire_email = left(sha256(f.stagiaire_email), 12)) AS taken
    FROM db_feedbacks f
)
SELECT date_trunc('month', date_saisie)::date AS month, count(*) AS nb_feedbacks,
       count(*) FILTER (comment_due) AS nb_comments_due, count(*) FILTER (email_due) AS nb_emails_due,
       count(*) FILTER (comment_due OR email_due) AS nb_rows_due, count(*) FILTER (email_due AND taken) AS nb_collisions
FROM marked
GROUP BY ALL
