"""Column expressions for money, statuses, report messages, UTC dates and times, and CSV fields.

Arguments are column names or SQL expressions. Each result is parsed from one SQL string, which takes a single
JVM call instead of the hundreds needed to build the same expression with ``Column`` operators.
"""
