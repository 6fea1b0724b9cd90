"""Matinee: a bronze, silver and gold lakehouse for cinema ticketing, on open-source Spark."""

__version__ = "0.2.0"
