"""Column expressions for text, numbers, timestamps and JSON, all evaluated inside the JVM."""
