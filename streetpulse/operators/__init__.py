"""DataFrame transformations for traffic data."""
