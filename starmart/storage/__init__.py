"""Storage layer: scratch tables, incremental batch tables, the warehouse and JDBC."""
