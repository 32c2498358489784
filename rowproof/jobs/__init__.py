"""Batch jobs. Each publishes its tables to an output folder (see ``sources.outputs``) and returns the stored tables."""
