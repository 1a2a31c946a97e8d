"""Batch jobs that read inputs, run the operators and publish tables to a store."""
