"""Sources and sinks: declared-schema readers for the feeds and CSV season files."""
