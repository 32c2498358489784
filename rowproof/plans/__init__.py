"""Audit rules and dataset metadata, including their validation and derivation."""
