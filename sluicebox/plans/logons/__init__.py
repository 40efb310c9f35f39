"""Logon analytics: daily rollups, per-account baselines and anomaly detection."""
