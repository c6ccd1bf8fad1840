WITH marked AS (
    SELECT *, session_id IN (SELECT id FROM db_sessions WHERE date_fin >= '2026-03-16') AS active FROM db_stagiaires
)
SELECT id, session_id, CASE WHEN active THEN email END AS email, marked.email IS NOT NULL AND NOT active AS erased
FROM marked
