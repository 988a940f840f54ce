SELECT
    (SELECT count(DISTINCT claim_id) FROM claims c
      WHERE NOT EXISTS (SELECT 1 FROM remits r WHERE r.claim_id = c.claim_id)) AS claims_without_remit,
    (SELECT count(*) FROM remits r
      WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = r.claim_id)) AS remits_without_claim,
    (SELECT count(*) FROM (SELECT claim_id FROM remits GROUP BY claim_id HAVING count(DISTINCT remit_id) >= 2)) AS claims_with_several_remits
