SELECT product_group, cob_yn, sec_plan_key, count(*) AS fills, count(saving) AS priced,
       count(*) FILTER (saving > 0) AS reduced,
       (sum(prim_pat_pay_amt) FILTER (saving IS NOT NULL))::DECIMAL(28, 2) AS total_prim_copay,
       (sum(final_opc) FILTER (saving IS NOT NULL))::DECIMAL(28, 2) AS total_opc,
       sum(saving)::DECIMAL(28, 2) AS total_saving
FROM (
    SELECT unnest(fill), fill.prim_pat_pay_amt::DECIMAL(28, 2) - fill.final_opc AS saving
    FROM {{journeys}}
    WHERE fill.seq IS NOT NULL
)
GROUP BY ALL
