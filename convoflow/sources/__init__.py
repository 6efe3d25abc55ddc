"""Readers: stored tables, landed feed JSON, spreadsheet exports, snapshots."""
