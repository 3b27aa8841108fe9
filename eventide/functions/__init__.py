"""Column expressions shared by the jobs (parsing, formatting, keys)."""
