-- One row per claim id (its first row by file_seq) with label, split and the 17 features;
-- ids whose row has a NULL feature are left out.
WITH first AS (
  SELECT * FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1),
f AS (
  SELECT id, claim_flag AS label,
    CASE WHEN ('0x' || left(md5('42:' || coalesce(CAST(id AS VARCHAR), '')), 8))::BIGINT / 4294967296 < 0.6
         THEN 'train' ELSE 'test' END AS split,
    [kids_driving::DOUBLE, age::DOUBLE, years_on_job::DOUBLE, travel_time::DOUBLE, time_in_force::DOUBLE,
     claim_freq::DOUBLE, mvr_points::DOUBLE, car_age::DOUBLE,
     CASE WHEN regexp_full_match(trim(income), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(income), '[$,]', '', 'g') AS BIGINT) END::DOUBLE,
     CASE WHEN regexp_full_match(trim(home_value), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(home_value), '[$,]', '', 'g') AS BIGINT) END::DOUBLE,
     CASE WHEN regexp_full_match(trim(bluebook), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(bluebook), '[$,]', '', 'g') AS BIGINT) END::DOUBLE,
     CASE WHEN regexp_full_match(trim(old_claim), '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)') THEN TRY_CAST(regexp_replace(trim(old_claim), '[$,]', '', 'g') AS BIGINT) END::DOUBLE,
     CASE WHEN lower(trim(car_use)) = 'commercial' THEN 1.0 ELSE 0.0 END,
     CASE WHEN lower(trim(revoked)) = 'yes' THEN 1.0 ELSE 0.0 END,
     CASE WHEN starts_with(lower(trim(urbanicity)), 'highly urban') THEN 1.0 ELSE 0.0 END,
     CASE WHEN lower(trim(red_car)) = 'yes' THEN 1.0 ELSE 0.0 END,
     CASE WHEN lower(trim(marital)) = 'yes' THEN 1.0 ELSE 0.0 END] AS features
  FROM first)
SELECT id, split, label, features FROM f WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
