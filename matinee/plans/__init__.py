"""The seventeen core tables and the jobs that refresh and register them."""
