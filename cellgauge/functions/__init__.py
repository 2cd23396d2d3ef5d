"""Column expressions for time, geospatial coordinates and exact arithmetic."""
