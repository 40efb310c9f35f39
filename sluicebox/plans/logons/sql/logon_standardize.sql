SELECT
    row_id,
    coalesce((failed_z - avg(failed_z) OVER ()) / nullif(stddev_pop(failed_z) OVER (), 0), 0) AS failed_z,
    coalesce((successful_z - avg(successful_z) OVER ()) / nullif(stddev_pop(successful_z) OVER (), 0), 0)
        AS successful_z,
    coalesce((computers_z - avg(computers_z) OVER ()) / nullif(stddev_pop(computers_z) OVER (), 0), 0)
        AS computers_z,
    coalesce((computer_domains - avg(computer_domains) OVER ()) / nullif(stddev_pop(computer_domains) OVER (), 0), 0)
        AS computer_domains,
    coalesce((src_ip_z - avg(src_ip_z) OVER ()) / nullif(stddev_pop(src_ip_z) OVER (), 0), 0) AS src_ip_z,
    coalesce((src_hosts - avg(src_hosts) OVER ()) / nullif(stddev_pop(src_hosts) OVER (), 0), 0) AS src_hosts
FROM {{logon_zscores}}
WHERE row_id IN (SELECT row_id FROM logon_daily WHERE successful_logons > 0)
