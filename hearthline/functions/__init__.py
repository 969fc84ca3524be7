"""Column expressions. All of them run in the JVM and are safe with ANSI mode enabled."""
