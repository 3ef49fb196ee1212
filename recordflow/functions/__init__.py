"""Column expressions for parsing manually entered text. All of them run inside the JVM."""
