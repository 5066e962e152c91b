"""Readers of the landed tables, text splitting of landed CSV lines, and result sinks."""
