-- The first 20 claim rows in upload order.
SELECT * FROM claim_records ORDER BY file_seq, id LIMIT 20
