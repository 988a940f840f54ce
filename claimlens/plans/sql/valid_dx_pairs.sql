SELECT DISTINCT cpt_code, icd10_code
FROM (SELECT cpt_code, unnest(valid_dx) AS icd10_code FROM procedure_codes)
WHERE icd10_code IS NOT NULL
