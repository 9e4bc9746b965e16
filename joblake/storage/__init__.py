"""Storage for job output: plain Parquet directories on any Hadoop file system, published atomically."""
