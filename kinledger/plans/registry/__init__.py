"""Jobs that query, maintain and monitor the file registry and the export storage."""
