SELECT note_min, note_max,
       row_number() OVER (PARTITION BY note_min, note_max ORDER BY note_globale, date_saisie DESC, id)::int AS row_no,
       session_id, note_globale, commentaire, source_csv,
       format('session={} note={} | {} (source: {})',
              session_id, note_globale, coalesce(commentaire, 'None'), source_csv) AS line
FROM (VALUES (1, 5), (3, 4), (4, 2)) ranges(note_min, note_max)
JOIN db_feedbacks ON note_globale BETWEEN note_min AND note_max
QUALIFY row_no <= 50
