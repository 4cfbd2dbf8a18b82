-- id as a 32-bit integer, NULL when it does not fit.
SELECT * REPLACE (TRY_CAST(id AS INTEGER) AS id) FROM claim_records
