SELECT count(*)::BIGINT AS n_rows, 28::INTEGER AS n_cols FROM claim_records
