"""Readers of the loaded tables, the KPI stores and the staging area."""
