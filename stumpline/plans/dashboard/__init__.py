"""Reporting tables for the dashboard."""
