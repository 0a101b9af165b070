"""DataFrame-to-DataFrame jobs; each composes with ``DataFrame.transform``."""
