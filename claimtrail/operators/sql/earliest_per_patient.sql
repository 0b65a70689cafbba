SELECT patient_id, min(rx.seq) AS first_rx_seq FROM {{journeys}} GROUP BY ALL
