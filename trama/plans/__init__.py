"""plans of trama."""
