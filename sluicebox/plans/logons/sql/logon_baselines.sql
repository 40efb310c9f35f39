SELECT
    dst_domain, dst_user, count(*) AS row_count,
    avg(failed) AS failed_mean, stddev_samp(failed) AS failed_std,
    avg(successful) AS successful_mean, stddev_samp(successful) AS successful_std,
    avg(computers) AS computers_mean, stddev_samp(computers) AS computers_std,
    avg(src_ip) AS src_ip_mean, stddev_samp(src_ip) AS src_ip_std
FROM (
    SELECT
        dst_domain, dst_user,
        coalesce(failed_logons, 0) AS failed,
        coalesce(successful_logons, 0) AS successful,
        coalesce(computers_successful_access, 0) AS computers,
        coalesce(src_ip_successful_access, 0) AS src_ip
    FROM logon_daily
    WHERE dst_domain IS NOT NULL AND dst_user IS NOT NULL
)
GROUP BY ALL
