-- Age in whole 365-day periods on 2025-01-01.
SELECT people_id,
  floor((DATE '2025-01-01' - CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dob, '%m/%d/%Y')::DATE END) / 365)::BIGINT AS age
FROM policyholders
