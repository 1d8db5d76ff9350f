"""Composite jobs: the medallion refresh, analysis run, exports and incremental merge."""
