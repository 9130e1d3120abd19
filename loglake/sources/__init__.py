"""I/O for file storage, manifests, CSV logs and Parquet tables."""
