"""Inputs: the table folder and the readers of uploaded scanner files (archives, CSV, XML, workbooks, HTML)."""
