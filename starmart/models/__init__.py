"""Imputation and prediction models for the warehouse. Each trains on Spark without sampling."""
