SELECT dst_domain, dst_user, row_id, log_date, coalesce(COLUMNS('_(logons|access)$'), 0)
FROM logon_daily
QUALIFY row_id = min(row_id) OVER (PARTITION BY dst_domain, dst_user)
