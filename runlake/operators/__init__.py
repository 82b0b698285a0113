"""DataFrame operators over runs, catalogs, contracts, sweeps, logs and reports."""
