"""Layer builds that read and write stored tables."""
