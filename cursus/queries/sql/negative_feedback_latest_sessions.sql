WITH latest AS (
    SELECT id AS session_id, client_id,
           row_number() OVER (PARTITION BY client_id ORDER BY date_fin DESC, id DESC)::int AS session_rank
    FROM db_sessions
    WHERE date_fin < date '2026-03-16'
)
SELECT id AS feedback_id, client_id, session_id, session_rank, note_globale, date_saisie, commentaire
FROM db_feedbacks JOIN latest USING (session_id)
WHERE session_rank <= 3 AND note_globale IN (1, 2)
