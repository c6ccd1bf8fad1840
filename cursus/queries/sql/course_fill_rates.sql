WITH counted AS (
    SELECT *, (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS headcount FROM db_sessions s
)
SELECT split_part(code, '-', 1) AS course, year(date_debut)::int AS year, quarter(date_debut)::int AS quarter,
       count(*) AS nb_sessions, sum(places_max)::bigint AS nb_places, sum(headcount)::bigint AS nb_stagiaires,
       CASE WHEN sum(places_max) > 0 THEN sum(headcount) / sum(places_max) END AS fill_rate,
       count(*) FILTER (headcount = 0) AS nb_empty, count(*) FILTER (headcount > places_max) AS nb_overbooked
FROM counted
GROUP BY ALL
