-- The settings of the default study, as one row.
SELECT ['QUORVEX', 'QUORVEX XR', 'TELBRANO', 'MIRZUDAL', 'OSKAVUNE'] AS basket,
       NULL::VARCHAR[] AS class_basket,
       false AS by_marketed_name,
       false AS final_only,
       []::VARCHAR[] AS exclude_reject_codes,
       true AS keep_null_reject
