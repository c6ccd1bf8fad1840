WITH ratings AS (SELECT * FROM db_feedbacks WHERE note_globale BETWEEN 1 AND 5)
SELECT s.id AS session_id, code,
       (SELECT raison_sociale FROM db_clients c WHERE c.id = s.client_id) AS client,
       (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS nb_stagiaires,
       (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id)
           / CASE WHEN places_max > 0 THEN places_max END AS fill_rate,
       (SELECT count(*) FROM ratings r WHERE r.session_id = s.id) AS nb_ratings,
       (SELECT avg(note_globale) FROM ratings r WHERE r.session_id = s.id) AS mean_rating,
       count(k.id) AS nb_contrats,
       coalesce(sum(montant_ht), 0)::decimal(22, 2) AS montant_total_ht,
       coalesce(sum(montant_ht) FILTER (statut = 'actif'), 0)::decimal(22, 2) AS montant_actif_ht
FROM db_sessions s LEFT JOIN db_contrats k ON k.session_id = s.id
GROUP BY s.id, code, s.client_id, places_max
