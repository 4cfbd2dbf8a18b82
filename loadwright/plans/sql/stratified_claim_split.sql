WITH first AS (
  SELECT id, claim_flag FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1
), ranked AS (
  SELECT id, claim_flag, count(*) OVER (PARTITION BY claim_flag) AS n,
         row_number() OVER (PARTITION BY claim_flag ORDER BY substr(md5('42:' || id), 1, 8), id) AS place
  FROM first
)
SELECT id, claim_flag, CASE WHEN place <= round(0.6 * n) THEN 'train' ELSE 'test' END AS split FROM ranked
