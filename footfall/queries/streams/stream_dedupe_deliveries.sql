SELECT DISTINCT * EXCLUDE (delivery_no, received_at) FROM event_deliveries
