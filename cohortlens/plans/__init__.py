"""End-to-end jobs: named queries over a dataset folder, batch runs, exports and incremental merges."""
