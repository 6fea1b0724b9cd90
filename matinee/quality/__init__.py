"""Data quality jobs that profile the feeds and report which records were dropped, and why."""
