"""Ingestion of landed API responses into staging tables: loads, quarantine and feed reports."""
