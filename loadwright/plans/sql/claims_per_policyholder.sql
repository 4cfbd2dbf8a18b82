-- Per source policyholder: claim rows and distinct ids from the claim source, then, over each id's
-- first row by file_seq, the ids with claim_flag = 1 and their paid amounts (money rule); zeros when none.
WITH first AS (
  SELECT * FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1),
per_person AS (
  SELECT people_id, count(*) AS n_claim_rows, count(DISTINCT id) AS n_claim_ids FROM claim_records GROUP BY people_id),
flagged AS (
  SELECT people_id, count(*) AS n_ids_with_claim,
         sum(CASE WHEN regexp_full_match(trim(claim_amount), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)')
                  THEN TRY_CAST(regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS BIGINT) END) AS paid_amount
  FROM first WHERE claim_flag = 1 GROUP BY people_id)
SELECT p.people_id, p.full_name,
       coalesce(n_claim_rows, 0)::BIGINT AS n_claim_rows, coalesce(n_claim_ids, 0)::BIGINT AS n_claim_ids,
       coalesce(n_ids_with_claim, 0)::BIGINT AS n_ids_with_claim, coalesce(paid_amount, 0)::BIGINT AS paid_amount
FROM policyholders p
LEFT JOIN per_person pp ON pp.people_id = p.people_id
LEFT JOIN flagged f ON f.people_id = p.people_id
