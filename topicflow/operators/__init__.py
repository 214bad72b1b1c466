"""DataFrame operators: message identity, latest-by-key, ordered scans, sinks and keyed tables."""
