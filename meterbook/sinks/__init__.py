"""Sinks: partitioned tables, spreadsheet workbooks and a relational table."""
