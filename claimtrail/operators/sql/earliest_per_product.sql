SELECT patient_id, product_group, rx.seq AS first_rx_seq FROM {{journeys}}
