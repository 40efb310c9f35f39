WITH scored AS (
    SELECT
        dst_domain, dst_user, log_date, failed_logons, successful_logons,
        round(log10(1 + greatest(0, if(
            min(failed_logons) OVER account < max(failed_logons) OVER account,
            (failed_logons - avg(failed_logons) OVER account) / stddev_samp(failed_logons) OVER account,
            failed_logons
        ))), 6) AS failed_z
    FROM {{logon_rollup_stream}}
    WHERE dst_domain IS NOT NULL AND dst_user IS NOT NULL
    WINDOW account AS (PARTITION BY dst_domain, dst_user)
)
SELECT *, row_number() OVER (ORDER BY failed_z DESC, dst_domain, dst_user, log_date) AS spike_rank
FROM scored
WHERE successful_logons > 0 AND failed_z > 0
