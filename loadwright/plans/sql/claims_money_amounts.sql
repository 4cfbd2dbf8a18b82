-- Money text to whole dollars: trimmed, '$' then digits (optionally grouped by commas in threes).
SELECT id, file_seq,
  CASE WHEN regexp_full_match(trim(income), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(income), '[$,]', '', 'g') AS BIGINT) END AS income,
  CASE WHEN regexp_full_match(trim(home_value), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(home_value), '[$,]', '', 'g') AS BIGINT) END AS home_value,
  CASE WHEN regexp_full_match(trim(bluebook), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(bluebook), '[$,]', '', 'g') AS BIGINT) END AS bluebook,
  CASE WHEN regexp_full_match(trim(old_claim), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(old_claim), '[$,]', '', 'g') AS BIGINT) END AS old_claim,
  CASE WHEN regexp_full_match(trim(claim_amount), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(claim_amount), '[$,]', '', 'g') AS BIGINT) END AS claim_amount
FROM claim_records
