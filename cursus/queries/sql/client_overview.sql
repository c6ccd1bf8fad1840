WITH enrolments AS (SELECT client_id, duree_heures FROM db_stagiaires JOIN db_sessions s ON s.id = session_id),
ratings AS (
    SELECT client_id, note_globale FROM db_feedbacks JOIN db_sessions s ON s.id = session_id
    WHERE note_globale BETWEEN 1 AND 5
)
SELECT c.id AS client_id, raison_sociale,
       (SELECT count(*) FROM db_sessions s WHERE s.client_id = c.id) AS nb_sessions,
       (SELECT count(*) FROM db_sessions s WHERE s.client_id = c.id AND date_fin >= '2026-03-16') AS nb_active_sessions,
       (SELECT count(*) FROM enrolments e WHERE e.client_id = c.id) AS nb_stagiaires,
       (SELECT coalesce(sum(duree_heures), 0) FROM enrolments e WHERE e.client_id = c.id)::bigint AS trainee_hours,
       (SELECT avg(note_globale) FROM ratings r WHERE r.client_id = c.id) AS mean_rating,
       coalesce(sum(montant_ht) FILTER (statut = 'actif'), 0)::decimal(22, 2) AS montant_actif_ht,
       max(date_signature) AS last_signature
FROM db_clients c LEFT JOIN db_contrats k ON k.client_id = c.id
GROUP BY c.id, raison_sociale
