"""Models fitted on the trade feed with Spark."""
