SELECT affiliate_id, affiliate_name, parent_id, state, program_tier, ingest_seq, bad_data_flag, unified_parent_id, normalized_name FROM silver_affiliate
