SELECT * FROM served_deliveries
