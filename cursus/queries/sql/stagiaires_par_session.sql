WITH counted AS (
    SELECT titre, client_id, (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS headcount
    FROM db_sessions s
)
SELECT titre, raison_sociale AS client, sum(headcount)::bigint AS nb_stagiaires
FROM counted JOIN db_clients ON db_clients.id = counted.client_id
GROUP BY ALL
ORDER BY nb_stagiaires DESC
