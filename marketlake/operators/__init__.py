"""DataFrame -> DataFrame operators: load semantics, quality, dimension and analytics."""
