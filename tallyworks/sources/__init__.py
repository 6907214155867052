"""Readers and writers for tables, CSV folders, landed files and topics."""
