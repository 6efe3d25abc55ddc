"""Column expressions. Every function maps Columns to a Column and runs in the JVM."""
