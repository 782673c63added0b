"""DataFrame-to-DataFrame operators: column shaping, unions over drifting schemas, profiling,
quality checks, dimension lookups, version handling, sketches, graphs and clustering."""
