"""Staging models, dimensions and fact tables of the SaaS warehouse."""
