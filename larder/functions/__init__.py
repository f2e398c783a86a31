"""Column expressions: everything here returns a Column and stays inside the JVM."""
