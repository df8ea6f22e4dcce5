"""operators of trama."""
