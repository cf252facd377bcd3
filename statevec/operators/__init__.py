"""DataFrame -> DataFrame operators of the raw, clean and metric layers."""
