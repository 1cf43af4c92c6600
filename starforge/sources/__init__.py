"""Readers of landing data (tables, CSV exports, workbooks) and the warehouse store."""
