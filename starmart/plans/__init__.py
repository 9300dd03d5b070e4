"""Transformations that build each table of the dimensional model from the exports."""
