WITH versions AS (
  SELECT s.* FROM policyholders s LEFT JOIN policyholders_loaded w USING (people_id)
  WHERE w.people_id IS NULL OR s.updated_at >= w.updated_at
  UNION ALL
  SELECT w.* FROM policyholders_loaded w LEFT JOIN policyholders s USING (people_id)
  WHERE s.people_id IS NULL OR s.updated_at <> w.updated_at
)
SELECT *, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY people_id ORDER BY updated_at) AS valid_to,
  lead(people_id) OVER (PARTITION BY people_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
