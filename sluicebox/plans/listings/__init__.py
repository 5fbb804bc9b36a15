"""Type inference, repair and profiling for the all-string real estate export."""
