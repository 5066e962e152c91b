"""DataFrame -> DataFrame building blocks. Every operator takes key columns and handles any
number of series, users, files or uploads in one DataFrame."""
