-- Per linked claim id: its policyholder, first arrival, position in the policyholder's history
-- (first arrival, then id), the previous claim id and the gap since its first arrival.
WITH per_id AS (
  SELECT people_id, id, min(received_at) AS first_received_at
  FROM claim_records WHERE people_id IS NOT NULL GROUP BY people_id, id),
w AS (
  SELECT *,
    row_number() OVER (PARTITION BY people_id ORDER BY first_received_at, id) AS claim_seq,
    lag(id) OVER (PARTITION BY people_id ORDER BY first_received_at, id) AS previous_id,
    lag(first_received_at) OVER (PARTITION BY people_id ORDER BY first_received_at, id) AS prev_at
  FROM per_id)
SELECT people_id, id, first_received_at, claim_seq, previous_id,
       date_diff('microsecond', prev_at, first_received_at) AS gap_micros
FROM w
