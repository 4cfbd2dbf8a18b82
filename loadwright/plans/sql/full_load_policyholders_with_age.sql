-- People with dob parsed and age in whole 365-day periods on 2025-01-01.
WITH p AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END AS dob)
  FROM policyholders)
SELECT *, floor((DATE '2025-01-01' - dob) / 365)::BIGINT AS age FROM p
