-- The fills that the cost model scores, with their split and reported cost.
SELECT patient_id, product_group,
       if(fill.final_opc_30 >= 0, if(fill.svc_dt < '2024-01-01', 'train', 'test'), 'impute') AS split_nm,
       fill.final_opc_30 AS opc_30
FROM {{journeys}}
WHERE fill.seq IS NOT NULL
