-- Per claim column: Spark type name, non-null count and row count.
SELECT 'id' AS column_name, 'bigint' AS data_type, count(id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'file_seq' AS column_name, 'bigint' AS data_type, count(file_seq)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'people_id' AS column_name, 'bigint' AS data_type, count(people_id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp_ntz' AS data_type, count(received_at)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'kids_driving' AS column_name, 'int' AS data_type, count(kids_driving)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'age' AS column_name, 'int' AS data_type, count(age)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'years_on_job' AS column_name, 'int' AS data_type, count(years_on_job)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'income' AS column_name, 'string' AS data_type, count(income)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'home_value' AS column_name, 'string' AS data_type, count(home_value)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'marital' AS column_name, 'string' AS data_type, count(marital)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'education' AS column_name, 'string' AS data_type, count(education)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'occupation' AS column_name, 'string' AS data_type, count(occupation)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'travel_time' AS column_name, 'int' AS data_type, count(travel_time)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'car_use' AS column_name, 'string' AS data_type, count(car_use)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'bluebook' AS column_name, 'string' AS data_type, count(bluebook)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'time_in_force' AS column_name, 'int' AS data_type, count(time_in_force)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'car_type' AS column_name, 'string' AS data_type, count(car_type)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'red_car' AS column_name, 'string' AS data_type, count(red_car)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'old_claim' AS column_name, 'string' AS data_type, count(old_claim)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'claim_freq' AS column_name, 'int' AS data_type, count(claim_freq)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'revoked' AS column_name, 'string' AS data_type, count(revoked)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'mvr_points' AS column_name, 'int' AS data_type, count(mvr_points)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'claim_amount' AS column_name, 'string' AS data_type, count(claim_amount)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'car_age' AS column_name, 'int' AS data_type, count(car_age)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'claim_flag' AS column_name, 'int' AS data_type, count(claim_flag)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'urbanicity' AS column_name, 'string' AS data_type, count(urbanicity)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
UNION ALL
SELECT 'adjuster_notes' AS column_name, 'string' AS data_type, count(adjuster_notes)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM claim_records
