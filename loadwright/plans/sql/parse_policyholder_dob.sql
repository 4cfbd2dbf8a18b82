-- dob as a date when it is month/day/four-digit-year naming a real date, else NULL.
SELECT people_id,
  CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END AS dob
FROM policyholders
