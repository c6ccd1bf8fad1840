SELECT id, session_id, created_at, first_value(id) OVER alike AS original_id
FROM db_feedbacks
WHERE stagiaire_email IS NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY session_id, date_saisie, note_globale, commentaire, source_csv ORDER BY created_at, id)
QUALIFY created_at > first_value(created_at) OVER alike
