WITH verdicts(check_name, id, failed) AS (
    SELECT 'sessions.client_id', id, client_id NOT IN (SELECT id FROM db_clients) FROM db_sessions
    UNION ALL SELECT 'stagiaires.session_id', id, session_id NOT IN (SELECT id FROM db_sessions) FROM db_stagiaires
    UNION ALL SELECT 'feedbacks.session_id', id, session_id NOT IN (SELECT id FROM db_sessions) FROM db_feedbacks
    UNION ALL SELECT 'contrats.client_id', id, client_id NOT IN (SELECT id FROM db_clients) FROM db_contrats
    UNION ALL SELECT 'contrats.session_id', id, session_id NOT IN (SELECT id FROM db_sessions) FROM db_contrats
    UNION ALL SELECT 'feedbacks.key', id,
                     count(stagiaire_email) OVER (PARTITION BY session_id, stagiaire_email, date_saisie) > 1
              FROM db_feedbacks
    UNION ALL SELECT 'feedbacks.note_globale', id, note_globale NOT BETWEEN 1 AND 5 FROM db_feedbacks
    UNION ALL SELECT 'sessions.date_fin', id, date_fin < date_debut FROM db_sessions
    UNION ALL SELECT 'contrats.statut', id, statut NOT IN ('actif', 'solde') FROM db_contrats
    UNION ALL SELECT 'stagiaires.email', id, NOT contains(email, '@') FROM db_stagiaires
)
SELECT check_name, count(*) AS nb_rows, count(*) FILTER (failed) AS nb_failed, min(id) FILTER (failed) AS first_id
FROM verdicts
GROUP BY check_name
