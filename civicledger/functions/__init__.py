"""Column expressions shared by the jobs (text, amounts, dates)."""
