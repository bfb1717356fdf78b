"""Analyses of request volume, agency performance and backlog."""
