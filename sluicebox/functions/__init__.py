"""Native column expressions that run in the JVM and work on both batch and streaming DataFrames."""
