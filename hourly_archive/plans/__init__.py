"""Composite jobs that chain operators and sinks: refresh an archive from
landed pages and read ranges back, rebuild an archive, export monthly files."""
