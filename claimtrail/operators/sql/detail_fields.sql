-- The enriched rows of `chosen`, which the including statement defines, with each detail field as `f_<field>`.
SELECT *, svc_dt AS f_date, seq AS f_seq, data_grade AS f_data_grade, claim_typ AS f_status,
       if(milestone = 'rx', rej_code, reject_cd) AS f_rej_code, prim_plan_key AS f_prim_plan_key,
       days_supply_cnt AS f_days_supply_cnt, dspnsd_qty AS f_dspnsd_qty, std_copay AS f_std_copay,
       COLUMNS('^prim_pat_pay_amt(.*)') AS "f_prim_copay\1", COLUMNS('^final_opc(.*)') AS "f_opc\1",
       rxs_30 AS f_rxs_30, sec_plan_key AS f_sec_plan_key, lifecycle_status AS f_lifecycle_status,
       plan_lvl AS f_plan_lvl, pt_fin_data_lvl AS f_pt_fin_data_lvl, cob_yn AS f_cob_yn, chnl_cd AS f_chnl_cd,
       provider_id AS f_provider_id, supplier_id AS f_supplier_id
FROM chosen
