"""Column expressions shared by the readers and operators (all JVM-side, no Python UDFs)."""
