-- The outcome of each response.
SELECT seq, kind, id, status_code, outcome FROM responses
