-- n - 1 copies of each whole row that occurs n times.
SELECT * FROM claim_records EXCEPT ALL SELECT DISTINCT * FROM claim_records
