"""Retention, churn and customer-lifecycle KPIs."""
