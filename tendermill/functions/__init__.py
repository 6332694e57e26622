"""Column expressions for parsing field values. All of them run in the JVM."""
