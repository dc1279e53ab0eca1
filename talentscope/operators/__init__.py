"""DataFrame-to-DataFrame operators of the workforce jobs."""
