"""Sources and sinks: input tables, bronze files, stored tables and job checkpoints."""
