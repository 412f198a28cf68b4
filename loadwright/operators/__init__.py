"""DataFrame-to-DataFrame operators over run logs, catalogs and loaded tables."""
