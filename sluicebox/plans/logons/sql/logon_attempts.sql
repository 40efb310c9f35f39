SELECT DISTINCT *, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS log_date
FROM logon_events
WHERE event_code IN (4624, 4625)
