"""Database monitoring from query logs: load, latency, errors, anomalies and root causes."""
