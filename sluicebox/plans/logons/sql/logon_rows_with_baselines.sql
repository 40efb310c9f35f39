SELECT * EXCLUDE (row_count)
FROM logon_daily
LEFT JOIN {{logon_baselines}} USING (dst_domain, dst_user)
