"""Table-in, table-out operators of the monitor."""
