-- Per claim id, its row with the smallest file_seq (rows sharing a file_seq are copies).
SELECT * FROM claim_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_seq) = 1
