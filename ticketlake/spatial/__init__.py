"""Spatial analyses of request locations, in state-plane coordinates (feet)."""
