-- Policyholders whose dob is present but does not parse.
SELECT * FROM policyholders
WHERE dob IS NOT NULL
  AND (NOT regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(dob, '%m/%d/%Y') IS NULL)
