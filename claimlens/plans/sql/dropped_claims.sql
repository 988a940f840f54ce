SELECT
    c.claim_id, c.patient_id, c.payer_id, c.department_id, c.cpt_code,
    CASE
        WHEN p.payer_id IS NULL THEN 'unknown_payer'
        WHEN d.department_id IS NULL THEN 'unknown_department'
        ELSE 'unknown_procedure'
    END AS drop_reason
FROM claims c
LEFT JOIN payers p ON c.payer_id = p.payer_id
LEFT JOIN departments d ON c.department_id = d.department_id
LEFT JOIN procedure_codes pc ON c.cpt_code = pc.cpt_code
WHERE p.payer_id IS NULL OR d.department_id IS NULL OR pc.cpt_code IS NULL
