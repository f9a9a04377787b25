SELECT partner_id, partner_name, partner_type, ingest_seq, bad_data_flag FROM silver_partner
