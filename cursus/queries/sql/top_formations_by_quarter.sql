WITH counted AS (
    SELECT *, year(date_debut)::int AS year, quarter(date_debut)::int AS quarter,
           (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS nb_stagiaires
    FROM db_sessions s
)
SELECT year, quarter,
       row_number() OVER (PARTITION BY year, quarter ORDER BY nb_stagiaires DESC, date_debut DESC, code)::int AS row_no,
       code, titre, date_debut, nb_stagiaires
FROM counted
QUALIFY row_no <= 10
