"""Column expressions for money, text, dates and CSV text. All of them run inside the JVM."""
