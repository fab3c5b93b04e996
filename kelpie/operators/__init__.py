"""Generic DataFrame operators: joins, aggregates, ordering and partitioning."""
