"""Audits of Structured Streaming sources.

Every ``start_...`` function returns the running query and publishes one release per micro-batch. Results never
depend on arrival order, batch boundaries or restarts.
"""
