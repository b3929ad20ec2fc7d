"""Structured Streaming jobs over delivery folders.

Each job reads a landing folder of delivery files with the fixed source
schema, keeps its progress and state in a checkpoint folder, and writes
through exactly-once sinks, so a job stopped at any point and started
again resumes from its last committed batch without losing or repeating
rows.
"""
