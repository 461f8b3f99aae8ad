WITH held AS (SELECT * FROM corpus_files SEMI JOIN ingested USING (app_id, apk_sha256)),
differences AS (
    (SELECT * FROM held EXCEPT ALL SELECT * FROM ingested)
    UNION ALL
    (SELECT * FROM ingested EXCEPT ALL SELECT * FROM held)
),
absent AS (SELECT * FROM ingested ANTI JOIN held USING (app_id, apk_sha256, relative_path))
SELECT app_id, apk_sha256,
       CASE WHEN n_held IS NULL THEN 'added' WHEN n_different IS NULL THEN 'complete' ELSE 'repaired' END AS state,
       coalesce(n_held, 0) AS rows_before, coalesce(n_absent, 0) AS missing_files, rows_after
FROM (SELECT app_id, apk_sha256, count(*) AS rows_after FROM ingested GROUP BY ALL)
NATURAL LEFT JOIN (SELECT app_id, apk_sha256, count(*) AS n_held FROM held GROUP BY ALL)
NATURAL LEFT JOIN (SELECT app_id, apk_sha256, count(*) AS n_different FROM differences GROUP BY ALL)
NATURAL LEFT JOIN (SELECT app_id, apk_sha256, count(*) AS n_absent FROM absent GROUP BY ALL)
