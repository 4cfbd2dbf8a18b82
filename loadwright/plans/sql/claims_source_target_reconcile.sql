-- Per id: row counts in source and warehouse and whether the multisets of whole rows agree.
WITH u AS (
  SELECT *, 1 AS cs, 0 AS ct FROM claim_records
  UNION ALL
  SELECT *, 0 AS cs, 1 AS ct FROM claims_loaded),
r AS (SELECT * EXCLUDE (cs, ct), sum(cs) AS cs, sum(ct) AS ct FROM u GROUP BY ALL)
SELECT id, sum(cs)::BIGINT AS n_source, sum(ct)::BIGINT AS n_target,
       CASE WHEN sum(ct) = 0 THEN 'source_only'
            WHEN sum(cs) = 0 THEN 'target_only'
            WHEN bool_and(cs = ct) THEN 'same'
            ELSE 'changed' END AS status
FROM r GROUP BY id
