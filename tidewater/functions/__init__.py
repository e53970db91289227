"""Column functions: decoding, strict JSON, typed fields and time labels."""
