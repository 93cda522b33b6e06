-- The values of the six enumerated types.
SELECT domain, value FROM domain_values
