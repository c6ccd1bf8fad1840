WITH names AS (
    SELECT id,
           lower(regexp_replace(raison_sociale, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS name
    FROM db_clients
    WHERE name != ''
),
cuts AS (
    SELECT id, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS place FROM names)
),
pairs AS (
    SELECT a.id AS a, b.id AS b, 0 AS distance FROM names a JOIN names b USING (name)
    UNION ALL SELECT a.id, b.id, 1 FROM cuts a JOIN cuts b USING (place, rest)
    UNION ALL SELECT a.id, b.id, 1 FROM cuts a JOIN names b ON name = rest
)
SELECT least(a, b) AS id_a, greatest(a, b) AS id_b, min(distance) AS distance
FROM pairs
WHERE a != b
GROUP BY ALL
