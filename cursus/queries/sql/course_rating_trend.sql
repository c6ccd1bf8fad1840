WITH quarters AS (
    SELECT split_part(code, '-', 1) AS course, year(date_saisie)::int AS year, quarter(date_saisie)::int AS quarter,
           count(*) AS nb_ratings, count(DISTINCT session_id) AS nb_sessions,
           avg(note_globale) AS mean_rating, avg((note_globale <= 2)::int) AS low_share
    FROM db_feedbacks JOIN db_sessions s ON s.id = session_id
    WHERE note_globale BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT q.*, p.mean_rating AS previous_mean
FROM quarters q LEFT JOIN quarters p ON p.course = q.course AND p.year * 4 + p.quarter + 1 = q.year * 4 + q.quarter
