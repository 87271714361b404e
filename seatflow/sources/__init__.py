"""Typed sources and sinks: snapshot tables, command logs, JSON bodies,
snapshot versions and document exports."""
