"""DataFrame-to-DataFrame operators of the bias audit."""
