"""Jobs that write results: full rebuilds, closing runs, incremental state
and verified snapshots."""
