SELECT * FROM write_outbox WHERE as_of = DATE '2024-06-15'
