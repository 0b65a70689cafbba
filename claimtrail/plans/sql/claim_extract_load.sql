-- Every field is read as every type; each column then picks the reading that it needs.
WITH split AS (
    SELECT line_id, file_nm, [nullif(t, '') FOR t IN string_split(line_txt, '|')] AS texts
    FROM claim_extract
    WHERE NOT coalesce(starts_with(line_txt, 'prim_claim_id|'), false)
),
readings AS (
    SELECT *,
           [if(t SIMILAR TO '-?[0-9]+', TRY_CAST(t AS BIGINT), NULL) FOR t IN texts] AS longs,
           [if(t SIMILAR TO '-?[0-9]+', TRY_CAST(t AS INT), NULL) FOR t IN texts] AS ints,
           [if(t SIMILAR TO '-?[0-9]+(\.[0-9]{1,2})?', TRY_CAST(t AS DECIMAL(18, 2)), NULL) FOR t IN texts] AS amounts,
           [if(t SIMILAR TO '-?[0-9]+(\.[0-9]{1,3})?', TRY_CAST(t AS DECIMAL(18, 3)), NULL) FOR t IN texts]
               AS quantities,
           [if(t SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND t >= '0001', TRY_CAST(t AS DATE), NULL) FOR t IN texts]
               AS dates
    FROM split
    WHERE len(texts) = 27
),
typed AS (
    SELECT line_id,
           longs[1] AS prim_claim_id, longs[2] AS patient_id, texts[3] AS ndc_cd, dates[4] AS svc_dt,
           texts[5] AS claim_typ, texts[6] AS encounter_final_claim_yn, longs[7] AS pharmacy_id,
           longs[8] AS provider_id, texts[9] AS data_grade, texts[10] AS reject_cd,
           texts[11] AS rjct_rsn_2_cd, texts[12] AS rjct_rsn_3_cd, longs[13] AS prim_plan_key,
           ints[14] AS days_supply_cnt, quantities[15] AS dspnsd_qty, amounts[16] AS std_copay,
           amounts[17] AS prim_pat_pay_amt, amounts[18] AS prim_pat_pay_amt_30,
           ints[19] AS prim_pat_pay_amt_index, ints[20] AS prim_pat_pay_amt_30_index,
           amounts[21] AS final_opc, amounts[22] AS final_opc_30, ints[23] AS final_opc_index,
           ints[24] AS final_opc_30_index, amounts[25] AS rxs_30, longs[26] AS sec_plan_key,
           longs[27] AS supplier_id
    FROM readings
),
cells AS (
    SELECT line_id, unnest(range(1, 28)) AS field_no,
           unnest([UNPACK(alias(COLUMNS(* EXCLUDE line_id)))]) AS column_nm,
           unnest([UNPACK(COLUMNS(* EXCLUDE line_id)::VARCHAR)]) AS reading
    FROM typed
),
misfits AS (
    SELECT line_id, arg_min(column_nm, field_no) AS bad_column
    FROM cells JOIN readings USING (line_id)
    WHERE reading IS NULL AND texts[field_no] IS NOT NULL
    GROUP BY ALL
)
SELECT split.line_id, file_nm,
       CASE WHEN typed.line_id IS NOT NULL THEN 'ok' WHEN bad_column IS NULL THEN 'field_count' ELSE 'bad_value' END
           AS outcome,
       bad_column, typed.* EXCLUDE (line_id)
FROM split
LEFT JOIN misfits USING (line_id)
LEFT JOIN typed ON typed.line_id = split.line_id AND bad_column IS NULL
