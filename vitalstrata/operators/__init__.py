"""DataFrame operators not built into Spark, designed so that skewed keys or groups cannot overload a single task."""
