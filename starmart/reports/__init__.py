"""Analytical reports for the warehouse."""
