"""Routing and structural analysis on the observed traffic graph of grid cells."""
