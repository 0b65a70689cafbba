SELECT patient_id, product_group,
       if(appr.seq IS NULL, 'N', 'Y') AS appr_flag, if(fill.seq IS NULL, 'N', 'Y') AS fill_flag
FROM {{journeys}}
