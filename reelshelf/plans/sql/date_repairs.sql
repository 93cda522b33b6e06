-- The dates that aren't plain full ones.
SELECT * FROM dates WHERE form <> 'full'
