"""DataFrame operators: ages, windows, scans, as-of lookups and record checks."""
