SELECT remit_id, claim_id, payer_id, remit_date, carc_code, denial_flag, paid_amount, billed_amount,
       adjustment_amount, remark_codes, batch_id, received_at
FROM remits
