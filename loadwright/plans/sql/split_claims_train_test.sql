-- Every claim row with its part: md5 of '42:<id>', first 8 hex digits / 2^32 below 0.6 is train.
SELECT *, CASE WHEN ('0x' || left(md5('42:' || coalesce(CAST(id AS VARCHAR), '')), 8))::BIGINT / 4294967296 < 0.6
               THEN 'train' ELSE 'test' END AS split
FROM claim_records
