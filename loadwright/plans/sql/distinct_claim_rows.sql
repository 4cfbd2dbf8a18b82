-- Each distinct whole row once.
SELECT DISTINCT * FROM claim_records
