-- Per claim id: the same policyholder's other ids and claims in the five years before it.
WITH first AS (
  SELECT id, people_id, received_at, claim_freq, claim_flag
  FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1),
prior AS (
  SELECT a.id, count(b.id) AS n_records, count(b.id) FILTER (b.claim_flag = 1) AS n_claims
  FROM first a LEFT JOIN first b
    ON a.people_id = b.people_id AND b.received_at < a.received_at AND b.received_at >= a.received_at - INTERVAL 5 YEAR
  GROUP BY a.id)
SELECT id, people_id, received_at, claim_freq,
       CASE WHEN people_id IS NOT NULL THEN n_records END AS prior_records,
       CASE WHEN people_id IS NOT NULL THEN n_claims END AS prior_claims,
       CASE WHEN people_id IS NOT NULL THEN n_claims - claim_freq END AS difference
FROM first JOIN prior USING (id)
