WITH days AS (
    SELECT *, date_debut + unnest(range(date_fin - date_debut + 1))::int AS day,
           (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS headcount
    FROM db_sessions s
)
SELECT split_part(code, '-', 1) AS course, day, count(*) AS nb_sessions,
       count(*) FILTER (day = date_debut) AS nb_starting,
       sum(places_max)::bigint AS nb_places, sum(headcount)::bigint AS nb_stagiaires
FROM days
GROUP BY ALL
