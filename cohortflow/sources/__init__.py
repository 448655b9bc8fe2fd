"""Reading the raw tables and storing analysis snapshots."""
