WITH weeks AS (
    SELECT created_at::date + unnest(range(7))::int AS day, note_globale
    FROM db_feedbacks
    WHERE created_at IS NOT NULL AND note_globale BETWEEN 1 AND 5
)
SELECT day, count(*) AS nb_feedbacks, count(*) FILTER (note_globale <= 2) AS nb_low, avg(note_globale) AS mean_rating
FROM weeks
GROUP BY day
