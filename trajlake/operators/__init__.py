"""DataFrame-to-DataFrame operators over trajectory tables."""
