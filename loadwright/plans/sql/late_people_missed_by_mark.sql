-- Source people absent from the warehouse copy yet at or below its largest people_id.
SELECT * FROM policyholders s
WHERE s.people_id <= (SELECT max(people_id) FROM policyholders_loaded)
  AND NOT EXISTS (SELECT 1 FROM policyholders_loaded t WHERE t.people_id = s.people_id)
