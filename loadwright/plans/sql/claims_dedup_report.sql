-- Rows, distinct rows, ids and repeated ids of the claim source and warehouse copy.
WITH per_id AS (
  SELECT 'claim_records' AS table_name, id, count(*) AS n FROM claim_records GROUP BY id
  UNION ALL
  SELECT 'claims_loaded', id, count(*) FROM claims_loaded GROUP BY id),
ids AS (
  SELECT table_name, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_ids,
         count(*) FILTER (WHERE n > 1)::BIGINT AS n_repeated_ids,
         coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS n_rows_repeated_id
  FROM per_id GROUP BY table_name),
dist AS (
  SELECT 'claim_records' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_records))::BIGINT AS n_distinct_rows
  UNION ALL
  SELECT 'claims_loaded', (SELECT count(*) FROM (SELECT DISTINCT * FROM claims_loaded))::BIGINT)
SELECT ids.table_name, n_rows, n_distinct_rows, n_ids, n_repeated_ids, n_rows_repeated_id
FROM ids JOIN dist USING (table_name)
