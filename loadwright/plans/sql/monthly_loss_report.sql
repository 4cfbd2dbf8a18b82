-- Claim ids, claims, claim rate and paid dollars per month and state, per month, and overall.
WITH first AS (
  SELECT people_id, CAST(date_trunc('month', received_at) AS DATE) AS month, claim_flag,
    CASE WHEN regexp_full_match(trim(claim_amount), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)')
         THEN TRY_CAST(regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS BIGINT) END AS paid
  FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1)
SELECT CASE grouping(month, state) WHEN 0 THEN 'state' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, state, count(*) AS n_records, count(*) FILTER (claim_flag = 1) AS n_claims,
       count(*) FILTER (claim_flag = 1) / count(*) AS claim_rate, CAST(coalesce(sum(paid), 0) AS BIGINT) AS paid
FROM first LEFT JOIN policyholders USING (people_id)
GROUP BY ROLLUP (month, state)
