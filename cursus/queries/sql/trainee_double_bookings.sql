WITH bookings AS (
    SELECT DISTINCT session_id, date_debut, date_fin,
           lower(regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS address
    FROM db_stagiaires JOIN db_sessions s ON s.id = session_id
    WHERE contains(email, '@') AND date_fin >= date_debut
)
SELECT address, a.session_id, count(*) AS nb_overlaps, min(b.session_id) AS first_other_id
FROM bookings a JOIN bookings b USING (address)
WHERE a.session_id != b.session_id AND a.date_debut <= b.date_fin AND b.date_debut <= a.date_fin
GROUP BY ALL
