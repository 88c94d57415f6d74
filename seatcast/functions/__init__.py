"""Row-level rules implemented as native column expressions that run in the JVM."""
