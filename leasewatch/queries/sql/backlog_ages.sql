SELECT *, DATE '2024-06-15' - notice_date AS age FROM addressed_leases WHERE in_notice
