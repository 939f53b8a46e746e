"""DataFrame-to-DataFrame operators of the click pipeline."""
