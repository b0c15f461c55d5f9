"""Column expressions shared by the operators. All run in the JVM and ignore the session time zone."""
