"""Plan-shaping helpers (skew splits) and batch compositions of the operators."""
