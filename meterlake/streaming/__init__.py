"""Structured Streaming jobs: continuous silver, daily gold, meter state and upload ingest.

Every query keeps its progress in a checkpoint location, so a stopped query
resumes where it left off and no input is processed twice.
"""
