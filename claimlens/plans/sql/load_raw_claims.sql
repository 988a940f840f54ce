SELECT claim_id, patient_id, payer_id, department_id, cpt_code, service_date, submission_date,
       billed_amount, units, icd10_code, modifier, auth_number, coverage_end_date, batch_id,
       received_at, billing_note
FROM claims
