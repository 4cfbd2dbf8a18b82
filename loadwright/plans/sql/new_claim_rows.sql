-- Source rows whose id equals no warehouse id (a NULL id matches nothing and stays).
SELECT * FROM claim_records s WHERE NOT EXISTS (SELECT 1 FROM claims_loaded t WHERE t.id = s.id)
