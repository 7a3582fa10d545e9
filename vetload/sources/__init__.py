"""Data sources and sinks: Parquet directories, databases, snapshots and report files."""
