"""Multi-table jobs: the layered refresh, incremental batches, exports and checks."""
