"""Column expressions for GTFS times, geometry, travel times, paths and CSV fields."""
