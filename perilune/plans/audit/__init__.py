"""Ingestion run log and cross-layer reconciliation checks."""
