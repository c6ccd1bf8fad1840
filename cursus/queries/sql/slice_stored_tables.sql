WITH positions(table_name, position) AS (
    SELECT 'db_clients', id // 1048576 FROM db_clients
    UNION ALL SELECT 'db_sessions', id // 1048576 FROM db_sessions
    UNION ALL SELECT 'db_stagiaires', id // 1048576 FROM db_stagiaires
    UNION ALL SELECT 'db_feedbacks', year(date_saisie) * 12 + month(date_saisie) FROM db_feedbacks
    UNION ALL SELECT 'db_contrats', id // 1048576 FROM db_contrats
)
SELECT table_name, (position % 256 + 256) % 256 AS slice, count(*) AS nb_rows
FROM positions
GROUP BY ALL
