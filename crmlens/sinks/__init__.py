"""Sinks: named report outputs, JSON documents and spreadsheet workbooks."""
