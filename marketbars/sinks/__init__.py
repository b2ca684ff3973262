"""Writers: clean CSV files, history tables, ledgers and snapshots."""
