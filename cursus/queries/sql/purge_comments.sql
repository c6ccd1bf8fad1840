SELECT * REPLACE (CASE WHEN date '2026-03-16' - date_saisie <= 30 THEN commentaire END AS commentaire)
FROM db_feedbacks
