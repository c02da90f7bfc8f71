"""Batch jobs that write the layers, from landed files to risk scores."""
