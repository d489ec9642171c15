"""Restartable multi-step jobs that load, merge, cluster and publish tables."""
