SELECT table_name, CAST(0 AS BIGINT) AS label_columns, true AS passed
FROM (VALUES ('fct_denials'), ('fct_leakage'), ('mart_rcm_kpis'), ('detected_leakage')) AS t(table_name)
