"""Sources: topic record envelopes, text files and database change logs."""
