-- Every claim row with its ranks, its sequence key and its resolved reject code.
SELECT *,
       coalesce(list_position(['RJ', 'RV', 'PD'], claim_typ), 4)::INT AS status_rank,
       coalesce(list_position(['Y', 'N'], encounter_final_claim_yn), 3)::INT AS finality_rank,
       format('{}-{}{}-{}', strftime(svc_dt, '%Y-%m-%d'), status_rank, finality_rank, prim_claim_id) AS seq,
       if(reject_cd IS NULL, NULL, coalesce(
           [code FOR code IN [reject_cd, rjct_rsn_2_cd, rjct_rsn_3_cd] IF code NOT IN ('69', '76', '56', 'N8')][1],
           reject_cd)) AS rej_code
FROM rx_claims
