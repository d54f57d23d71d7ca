"""DataFrame -> DataFrame operators: validation, audit, upsert, change logs and reports."""
