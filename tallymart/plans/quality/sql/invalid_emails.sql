SELECT * FROM raw_customers WHERE regexp_matches(email, '(?s)@.*\.') IS NOT TRUE
