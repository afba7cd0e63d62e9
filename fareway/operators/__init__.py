"""Generic DataFrame operators: projections, lookup joins, the wide table
built from a join specification, keyed deduplication, type 1 and type 2
slowly changing dimensions, and distributed neighbour lookups."""
