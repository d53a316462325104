"""Column expressions for spans, timestamps, text and JSON. All of them run in the JVM."""
