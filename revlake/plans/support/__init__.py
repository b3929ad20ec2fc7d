"""Support-load and account-health KPIs."""
