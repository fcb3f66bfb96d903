"""DataFrame → DataFrame operators.  No I/O happens here; plans add sources and sinks."""
