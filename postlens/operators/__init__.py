"""DataFrame operators: tokens and annotation, labels, classifiers, sketches, profile checks, dedupe."""
