"""DataFrame operators: decoding, features, training, scoring and metrics."""
