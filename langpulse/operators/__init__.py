"""DataFrame-to-DataFrame operators. Most work on batch and streaming frames alike."""
