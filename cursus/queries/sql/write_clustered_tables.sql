SELECT * EXCLUDE (created_at)
FROM db_contrats
WHERE statut = 'actif' AND year(date_signature) = 2025
