"""DataFrame operators: attribute widening, line rebuilding, dimensions, measures, data checks."""
