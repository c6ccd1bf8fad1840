WITH everything AS (
    SELECT 'db_sessions' AS table_name, id, id AS session_id FROM db_sessions
    UNION ALL SELECT 'db_stagiaires', id, session_id FROM db_stagiaires
    UNION ALL SELECT 'db_feedbacks', id, session_id FROM db_feedbacks
    UNION ALL SELECT 'db_contrats', id, session_id FROM db_contrats
)
SELECT *
FROM everything
WHERE session_id IN (
    SELECT id FROM db_sessions WHERE date_fin < '2021-03-16'
    EXCEPT SELECT session_id FROM db_contrats WHERE date_signature >= '2021-03-16'
)
