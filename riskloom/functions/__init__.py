"""Column expressions: parsing, money, dates and the risk rules. All of them run in the JVM."""
