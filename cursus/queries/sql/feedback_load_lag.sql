WITH lags AS (
    SELECT source_csv, (created_at::date - date_saisie)::int AS lag FROM db_feedbacks WHERE created_at IS NOT NULL
)
SELECT source_csv, count(*) AS nb_feedbacks,
       list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 30) AS nb_over_30, count(*) FILTER (lag > 180) AS nb_over_180
FROM lags
GROUP BY source_csv
