WITH findings AS (
    SELECT unnest([
               CASE WHEN s.id IS NULL THEN 'unknown_session' END,
               CASE WHEN k.client_id != s.client_id THEN 'other_client' END,
               CASE WHEN date_signature > date_debut THEN 'signed_late' END,
               CASE WHEN statut = 'actif' AND date_fin < '2026-03-16' THEN 'active_after_end' END
           ]) AS finding, session_id, k.id AS contract_id, montant_ht
    FROM db_contrats k LEFT JOIN db_sessions s ON s.id = session_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
UNION ALL
SELECT 'no_contract', id, NULL, NULL
FROM db_sessions
WHERE id IN (SELECT session_id FROM db_stagiaires) AND id NOT IN (SELECT session_id FROM db_contrats)
