"""Reading and writing: input tables, pages over HTTP, HTML tables, CSV
snapshots and the month-partitioned catalog."""
