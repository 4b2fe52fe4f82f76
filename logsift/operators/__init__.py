"""DataFrame operators over log records; each composes with ``DataFrame.transform``."""
