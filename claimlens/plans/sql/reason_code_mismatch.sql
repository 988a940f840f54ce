WITH pairs AS (
    SELECT l.injected_error, r.carc_code
    FROM fault_labels l
    JOIN remits r ON r.claim_id = l.claim_id
    WHERE l.is_preventable AND r.denial_flag
),
scored AS (
    SELECT
        count(*) AS preventable_denials,
        count(*) FILTER (WHERE carc_code IS NULL OR carc_code <> CASE injected_error
            WHEN 'duplicate_claim' THEN '18' WHEN 'coverage_termed' THEN '27'
            WHEN 'timely_filing' THEN '29' WHEN 'missing_auth' THEN '197'
            WHEN 'invalid_dx_pair' THEN '11' WHEN 'missing_modifier' THEN '4' END
            OR injected_error IS NULL) AS mismatched
    FROM pairs
)
SELECT
    preventable_denials,
    mismatched,
    CASE WHEN preventable_denials = 0 THEN 0.0 ELSE
        CAST((2 * mismatched * 10000 + preventable_denials) // (2 * preventable_denials) AS DOUBLE) / 10000 END AS mismatch_share
FROM scored
