"""Column expressions: payload decoding and binary field decoding."""
