"""Churn prediction on Spark MLlib."""
