WITH totals AS (
    SELECT *, round(failed_z + successful_z + computers_z + src_ip_z, 6) AS total
    FROM logon_daily
    JOIN {{logon_zscores}} USING (row_id)
), scored AS (
    SELECT *, total - (SELECT quantile_cont(total, 0.99) FROM totals) AS score
    FROM totals
)
SELECT
    row_id, coalesce(dst_domain, 'nan') || ' ' || coalesce(dst_user, 'nan') AS label, log_date, score,
    row_number() OVER (ORDER BY total DESC, row_id) AS outlier_rank,
    count(*) OVER () AS outlier_count
FROM scored
WHERE score > 1e-12 AND successful_logons > 0
