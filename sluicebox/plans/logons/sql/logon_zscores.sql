SELECT
    row_id,
    log10(1 + greatest(0, if(
        failed_std > 0, (failed_logons - failed_mean) / failed_std, failed_logons
    ))) AS failed_z,
    log10(1 + greatest(0, if(
        successful_std > 0, (successful_logons - successful_mean) / successful_std, successful_logons
    ))) AS successful_z,
    log10(1 + greatest(0, if(
        computers_std > 0, (computers_successful_access - computers_mean) / computers_std, computers_successful_access
    ))) AS computers_z,
    CAST(coalesce(computer_domains_successful_access, 0) AS DOUBLE) AS computer_domains,
    log10(1 + greatest(0, if(
        src_ip_std > 0, (src_ip_successful_access - src_ip_mean) / src_ip_std, src_ip_successful_access
    ))) AS src_ip_z,
    CAST(coalesce(src_host_name_successful_access, 0) AS DOUBLE) AS src_hosts
FROM logon_daily
LEFT JOIN {{logon_baselines}} USING (dst_domain, dst_user)
