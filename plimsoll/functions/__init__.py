"""Column expressions for message fields, timestamps, positions, NMEA sentences and file names."""
