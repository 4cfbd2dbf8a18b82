-- Per people column: Spark type name, non-null count and row count.
SELECT 'people_id' AS column_name, 'bigint' AS data_type, count(people_id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'full_name' AS column_name, 'string' AS data_type, count(full_name)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'dob' AS column_name, 'string' AS data_type, count(dob)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'marital' AS column_name, 'string' AS data_type, count(marital)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'education' AS column_name, 'string' AS data_type, count(education)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'occupation' AS column_name, 'string' AS data_type, count(occupation)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, count(city)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'state' AS column_name, 'string' AS data_type, count(state)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'email' AS column_name, 'string' AS data_type, count(email)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(created_at)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
UNION ALL
SELECT 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(updated_at)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM policyholders
