"""Table sources and sinks: files, the Spark catalog, databases, and the two source systems."""
