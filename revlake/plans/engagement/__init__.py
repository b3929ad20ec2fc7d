"""Product-engagement KPIs."""
