"""Sources and sinks: readings tables, delimited uploads, workbooks, report writers."""
