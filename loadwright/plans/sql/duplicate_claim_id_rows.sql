-- Claim rows whose id occurs on more than one row, the first occurrence included.
SELECT * FROM claim_records QUALIFY count(*) OVER (PARTITION BY id) > 1
