"""DataFrame-to-DataFrame operators: lines, VPN logins, traffic sessions,
collector records, ranking and graph analytics."""
