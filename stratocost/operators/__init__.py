"""DataFrame -> DataFrame operators of the cost pipeline."""
