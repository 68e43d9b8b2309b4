"""Flight table maintenance and data exchange with external systems."""
