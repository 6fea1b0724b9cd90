"""Column expressions shared by the tables and reports."""
