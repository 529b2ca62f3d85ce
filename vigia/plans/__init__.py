"""Jobs and named queries that read tables from a folder and compose the operators."""
