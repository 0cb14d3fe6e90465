"""Runnable jobs: each reads the forum tables under a root folder and returns a DataFrame."""
