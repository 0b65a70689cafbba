-- Every claim row with its sequence key, grade attributes and pharmacy channel.
SELECT *
FROM {{sequenced_claims}}
LEFT JOIN data_grades USING (data_grade)
LEFT JOIN (SELECT DISTINCT pharmacy_id, chnl_cd FROM pharmacies) USING (pharmacy_id)
