"""DataFrame operators of the refinery; each is DataFrame(s) -> DataFrame."""
