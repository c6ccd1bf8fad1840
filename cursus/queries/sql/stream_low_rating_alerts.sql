SELECT session_id, date_trunc('week', date_saisie)::date AS week_start, code, client_id,
       count(*) AS nb_feedbacks, count(*) FILTER (note_globale <= 2) AS nb_low
FROM db_feedbacks LEFT JOIN db_sessions s ON s.id = session_id
WHERE note_globale BETWEEN 1 AND 5
GROUP BY ALL
HAVING nb_low >= 3 AND nb_low * 2 >= nb_feedbacks
