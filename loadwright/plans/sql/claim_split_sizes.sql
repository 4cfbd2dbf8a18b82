-- Rows and distinct ids per part of the seeded split.
WITH s AS (
  SELECT id, CASE WHEN ('0x' || left(md5('42:' || coalesce(CAST(id AS VARCHAR), '')), 8))::BIGINT / 4294967296 < 0.6
                  THEN 'train' ELSE 'test' END AS split
  FROM claim_records)
SELECT split, count(*)::BIGINT AS n_rows, count(DISTINCT id)::BIGINT AS n_ids FROM s GROUP BY split
