WITH totals AS (
    SELECT client_id, sum(montant_ht) AS total FROM db_contrats WHERE statut IN ('actif', 'solde') GROUP BY ALL
)
SELECT client_id, raison_sociale, total::decimal(22, 2) AS montant_total_ht,
       rank() OVER richer AS client_rank,
       (sum(total) OVER richer)::decimal(22, 2) AS cumulative_ht,
       (sum(total) OVER richer)::double / nullif(sum(total) OVER (), 0)::double AS cumulative_share
FROM totals LEFT JOIN db_clients ON id = client_id
WINDOW richer AS (ORDER BY total DESC)
