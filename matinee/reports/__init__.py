"""Business reports built on the silver and gold tables."""
