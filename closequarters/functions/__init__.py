"""Column expressions for geospatial calculations, timestamps and text parsing."""
