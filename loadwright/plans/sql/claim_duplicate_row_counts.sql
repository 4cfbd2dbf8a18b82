-- Distinct whole rows and surplus copies; a class with no rows is omitted.
WITH t AS (
  SELECT (SELECT count(*) FROM claim_records) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_records)) AS d)
SELECT false AS is_duplicate, d AS n FROM t WHERE d > 0
UNION ALL
SELECT true AS is_duplicate, total - d AS n FROM t WHERE total - d > 0
