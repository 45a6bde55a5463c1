"""Column expressions shared by the reports and loads (all JVM-side built-ins)."""
