"""Column expressions for time, distance, grids and JSON. All of them run inside the JVM."""
