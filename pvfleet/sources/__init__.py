"""Inputs and outputs: landing tables, uploaded vendor files, workbooks and CSV sinks."""
