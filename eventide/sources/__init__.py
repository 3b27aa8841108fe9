"""Sources and sinks: table loaders, text/CSV readers, tables kept up to date by key."""
