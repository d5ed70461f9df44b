"""Transformation logic for each job, as DataFrame-to-DataFrame functions independent of storage paths."""
