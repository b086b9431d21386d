"""Reports on the silver and gold tables: data quality, dashboards, calls and berths."""
