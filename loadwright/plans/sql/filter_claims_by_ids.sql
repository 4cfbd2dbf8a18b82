SELECT * FROM claims_loaded WHERE id IN (100000000, 100000101, 9)
