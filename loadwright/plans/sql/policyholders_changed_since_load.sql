-- People in both tables whose rows differ, with the differing columns in table order.
WITH d AS (
  SELECT s.people_id, list_filter([
    CASE WHEN s.full_name IS DISTINCT FROM t.full_name THEN 'full_name' END,
    CASE WHEN s.dob IS DISTINCT FROM t.dob THEN 'dob' END,
    CASE WHEN s.gender IS DISTINCT FROM t.gender THEN 'gender' END,
    CASE WHEN s.marital IS DISTINCT FROM t.marital THEN 'marital' END,
    CASE WHEN s.education IS DISTINCT FROM t.education THEN 'education' END,
    CASE WHEN s.occupation IS DISTINCT FROM t.occupation THEN 'occupation' END,
    CASE WHEN s.city IS DISTINCT FROM t.city THEN 'city' END,
    CASE WHEN s.state IS DISTINCT FROM t.state THEN 'state' END,
    CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
    CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
    CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM policyholders s JOIN policyholders_loaded t USING (people_id))
SELECT * FROM d WHERE len(changed_columns) > 0
