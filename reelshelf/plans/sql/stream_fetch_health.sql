-- Requests by kind and UTC hour.
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS requests, count(*) FILTER (status_code = 200) AS answered,
       count(*) FILTER (status_code = 404) AS not_found,
       requests - answered - not_found AS refused, refused / requests AS refused_share
FROM responses
GROUP BY kind, hour_start
