"""DataFrame operators: flattening, references, matching, filters and reports."""
