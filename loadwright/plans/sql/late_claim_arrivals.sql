-- Claim rows received later than the earliest arrival among rows with a larger id.
WITH per_id AS (SELECT id, min(received_at) AS first_at FROM claim_records WHERE id IS NOT NULL GROUP BY id),
after AS (
  SELECT id, min(first_at) OVER (ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS bound FROM per_id)
SELECT c.id, c.file_seq, c.received_at, a.bound AS earliest_later_key_at,
       date_diff('microsecond', a.bound, c.received_at) AS late_by_micros
FROM claim_records c JOIN after a USING (id)
WHERE c.received_at > a.bound
