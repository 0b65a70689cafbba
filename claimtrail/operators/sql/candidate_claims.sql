-- The rows that may become a milestone of the default basket, with copies and null keys.
SELECT * EXCLUDE (payer_msg)
FROM {{enriched_claims}} JOIN {{basket_codes}} USING (ndc_cd)
WHERE status_rank <= 3 AND encounter_final_claim_yn IS NOT NULL
