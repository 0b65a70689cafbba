SELECT * EXCLUDE (loaded_ts, payer_msg) FROM rx_claims
