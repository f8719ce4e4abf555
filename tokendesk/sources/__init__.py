"""Sources (declared-schema table reads) and sinks (stage outputs)."""

from tokendesk.sources.tables import Tables, job_dir, read_table, shared_dir, table_path

__all__ = ["Tables", "job_dir", "read_table", "shared_dir", "table_path"]
