SELECT 'payment_band' AS "check", count(*) AS violations, count(*) = 0 AS passed
FROM (SELECT denial_flag, CAST(paid_amount AS DECIMAL(18, 2)) AS paid, CAST(billed_amount AS DECIMAL(18, 2)) AS billed FROM remits)
WHERE denial_flag = false
  AND (billed = 0 OR NOT (100 * paid BETWEEN 45 * billed AND 75 * billed))
