SELECT * FROM {{milestone_repeats}} WHERE claim_copies > 1 OR pharmacy_rows > 1 OR sharing_groups > 1
