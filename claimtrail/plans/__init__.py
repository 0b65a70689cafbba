"""Jobs that write tables: the tracked build, loads, merges and refreshes."""
