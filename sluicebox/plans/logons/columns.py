"""Column names for the daily logon table and its derived features."""

ACCOUNT_KEYS = ("dst_domain", "dst_user")
ACCOUNT_DAY_KEYS = (*ACCOUNT_KEYS, "log_date")

# Maps each distinct-count column to the event field it counts over successful logons.
DISTINCT_COUNTS = {
    "computers_successful_access": "computer",
    "src_ip_successful_access": "src_ip",
    "computer_domains_successful_access": "computer_domain",
    "src_host_name_successful_access": "src_host_name",
}
COUNT_COLUMNS = ("failed_logons", "successful_logons", *DISTINCT_COUNTS)

# Count columns compared with the account's baseline, keyed by derived column prefix.
BASELINE_COUNTS = {
    "failed": "failed_logons",
    "successful": "successful_logons",
    "computers": "computers_successful_access",
    "src_ip": "src_ip_successful_access",
}
# Count columns passed to the model unscaled, keyed by feature name.
RAW_FEATURES = {
    "computer_domains": "computer_domains_successful_access",
    "src_hosts": "src_host_name_successful_access",
}
ZSCORE_COLUMNS = tuple(f"{prefix}_z" for prefix in BASELINE_COUNTS)
FEATURES = (
    "failed_z",
    "successful_z",
    "computers_z",
    "computer_domains",
    "src_ip_z",
    "src_hosts",
)
