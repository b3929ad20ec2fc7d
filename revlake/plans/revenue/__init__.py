"""Recurring-revenue KPIs."""
