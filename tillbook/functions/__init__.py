"""Column expressions for money, dates and text values. All of them run inside the JVM."""
