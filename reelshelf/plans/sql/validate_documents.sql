-- Each reason for which a strict load rejects a stored row.
SELECT kind, seq, reason, id FROM rejections
