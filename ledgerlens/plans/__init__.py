"""Jobs: each reads the landing tables under a data folder and returns a
DataFrame (and, where the job publishes tables, writes them)."""
