"""End-to-end jobs composed from the operators: lap features, driver-race features, reports."""
