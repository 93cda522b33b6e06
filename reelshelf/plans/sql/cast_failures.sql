-- The timestamps and counters that fail their rule.
SELECT kind, seq, field, id, raw_value FROM unconvertible
