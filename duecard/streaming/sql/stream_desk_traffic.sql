SELECT date_trunc('hour', requested_at) AS hour_start, kind,
       count(DISTINCT seq) AS request_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM desk_requests
GROUP BY ALL
