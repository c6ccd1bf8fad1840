WITH addresses AS (
    SELECT DISTINCT session_id,
           regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS address
    FROM db_stagiaires
    WHERE address != ''
),
matches AS (
    SELECT a.session_id, address, f.id
    FROM (SELECT *, unnest([address, left(sha256(address), 12)]) AS author FROM addresses) a
    JOIN db_feedbacks f ON f.session_id = a.session_id AND stagiaire_email = author
),
counted AS (
    SELECT s.id AS session_id,
           (SELECT count(*) FROM addresses a WHERE a.session_id = s.id) AS nb_addresses,
           (SELECT count(DISTINCT address) FROM matches m WHERE m.session_id = s.id) AS nb_responded,
           (SELECT count(*) FROM db_feedbacks f WHERE f.session_id = s.id AND stagiaire_email IS NULL) AS nb_anonymous,
           (SELECT count(stagiaire_email) FROM db_feedbacks f ANTI JOIN matches USING (id)
            WHERE f.session_id = s.id) AS nb_unmatched
    FROM db_sessions s
)
SELECT session_id, nb_addresses, nb_responded, nb_responded / nullif(nb_addresses, 0) AS response_rate,
       nb_anonymous, nb_unmatched
FROM counted
