"""Build an hourly star schema of taxi trips and air temperatures with Spark."""
