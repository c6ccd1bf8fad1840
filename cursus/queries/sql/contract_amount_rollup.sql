WITH dated AS (SELECT *, year(date_signature)::int AS year, quarter(date_signature)::int AS quarter FROM db_contrats)
SELECT (3 - grouping(statut) - grouping(year) - grouping(quarter))::int AS level, statut, year, quarter,
       count(*) AS nb_contrats, count(DISTINCT client_id) AS nb_clients,
       sum(montant_ht)::decimal(22, 2) AS montant_total_ht
FROM dated
GROUP BY ROLLUP (statut, year, quarter)
HAVING count(*) > 0
