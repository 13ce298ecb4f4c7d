SELECT * EXCLUDE (tenant), DATE '2024-06-15' AS as_of, day(as_of) = 1 AS first_of_month
FROM lease_register
