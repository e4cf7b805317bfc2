"""Input tables with declared schemas, and the text sources and sinks of the pipeline."""
