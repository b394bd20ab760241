"""Whole jobs: each takes a session and a store folder and returns a DataFrame."""
