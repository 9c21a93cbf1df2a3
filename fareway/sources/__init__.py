"""Sources: typed file scans, monthly file sets, stored tables and recorded topics."""
