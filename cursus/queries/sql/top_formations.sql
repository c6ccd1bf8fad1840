SELECT code, titre, date_debut, (SELECT count(*) FROM db_stagiaires t WHERE t.session_id = s.id) AS nb_stagiaires
FROM db_sessions s
WHERE quarter(date_debut) = 3
ORDER BY nb_stagiaires DESC, date_debut DESC, code
LIMIT 10
