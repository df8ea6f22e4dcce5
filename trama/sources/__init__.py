"""sources of trama."""
