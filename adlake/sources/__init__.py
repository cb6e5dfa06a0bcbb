"""Sources and sinks: feed tables, landing CSV files, warehouse tables and JDBC."""
