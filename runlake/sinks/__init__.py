"""Writers of run artifacts, summaries and archives."""
