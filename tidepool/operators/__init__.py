"""DataFrame operators: scans, windows, sessions, alerts, routing and counts."""
