SELECT 'claims' AS table_name, (SELECT count(*) FROM claims) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS distinct_rows,
       (SELECT count(*) FROM claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS repeated_rows
UNION ALL
SELECT 'remits', (SELECT count(*) FROM remits),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM remits)),
       (SELECT count(*) FROM remits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM remits))
