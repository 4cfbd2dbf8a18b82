-- The warehouse table after a full load: exactly the source rows.
SELECT * FROM claim_records
