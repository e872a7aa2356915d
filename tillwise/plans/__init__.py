"""End-to-end batch jobs. Each is idempotent and writes its tables, quarantine and reports to a ``TableStore``."""
