"""Batch jobs that combine the operators and publish their results: loads, closes and exports."""
