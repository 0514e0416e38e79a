"""DataFrame -> DataFrame operators: parse, split, interval join, distance, reports."""
