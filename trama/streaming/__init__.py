"""streaming of trama."""
