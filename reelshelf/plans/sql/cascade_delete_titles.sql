-- The rows of each table before and after the titles with a tombstone are deleted.
SELECT table_name, rows_before, rows_after FROM table_sizes
