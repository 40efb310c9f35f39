SELECT *
FROM {{logon_rollup_stream}}
QUALIFY log_date > max(log_date) OVER () - 21
