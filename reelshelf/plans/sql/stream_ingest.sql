-- Each hit and each 404, once.
SELECT seq, kind, id, outcome || 's' AS sink,
       CASE WHEN outcome = 'document' THEN length(body)::INTEGER END AS body_length
FROM responses
WHERE outcome <> 'retry'
