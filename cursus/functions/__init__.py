"""Column expressions shared across jobs. All use built-in Spark functions, so they run entirely in the JVM."""
