"""functions of trama."""
