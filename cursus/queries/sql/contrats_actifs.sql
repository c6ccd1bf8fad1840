WITH active AS (SELECT client_id AS id, montant_ht FROM db_contrats WHERE statut = 'actif')
SELECT raison_sociale, count(*) AS nb_contrats_actifs, sum(montant_ht)::decimal(22, 2) AS montant_total_ht
FROM active JOIN db_clients USING (id)
GROUP BY ALL
ORDER BY nb_contrats_actifs DESC
