"""Column expressions for text, time, CSV and JSON. All of them run inside the JVM."""
