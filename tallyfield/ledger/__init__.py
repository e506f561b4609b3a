"""Token ledger analytics: trading pools, pool event logs, transfers and pool collapse detection."""
