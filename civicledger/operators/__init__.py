"""DataFrame -> DataFrame operators for each data domain."""
