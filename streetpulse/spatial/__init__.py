"""Spatial operations on coordinates rather than grid cells: nearest places, clustering, track and street geometry."""
