"""Column expressions for parsing, arithmetic, dates, scoring and geospatial calculations."""
