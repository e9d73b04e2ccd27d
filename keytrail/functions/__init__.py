"""Column expressions for the fields of a hit. All of them run inside the JVM."""
