"""Business queries over invoice lines, one module per topic.

Every operator takes a DataFrame with the line columns it needs and returns a
lazy DataFrame; none collects or writes.  Each module also carries the
reference SQL (DuckDB dialect, over a view named ``invoice_lines``) that
states what its queries return; the tests compare both.
"""
