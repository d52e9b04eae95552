"""Readers for the delivered tables and raw CSV manifests."""
