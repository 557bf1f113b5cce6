"""Column-level helpers shared by the operators: filters, calendar math, exact rounding, ranks."""
