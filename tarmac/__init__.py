"""Spark jobs for scheduled-flight records: cleaning, analysis, delay model, message scoring."""
