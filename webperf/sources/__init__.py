"""Table scans with declared schemas, and the parsing of landed audit JSON."""
