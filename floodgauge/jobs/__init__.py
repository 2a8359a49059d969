"""Batch jobs that validate their inputs and write results to a given output directory."""
