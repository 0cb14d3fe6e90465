"""DataFrame-to-DataFrame operators over the forum tables."""
