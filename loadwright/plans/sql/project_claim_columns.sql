SELECT id, claim_amount FROM claim_records
