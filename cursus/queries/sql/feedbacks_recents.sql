SELECT session_id, stagiaire_email, note_globale, commentaire, date_saisie, created_at
FROM db_feedbacks
WHERE created_at > timestamp '2026-03-09 06:00:00'
ORDER BY created_at DESC, id DESC
LIMIT 50
