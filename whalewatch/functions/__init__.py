"""Column expressions for money, timestamps and numbers. None of them uses a Python UDF."""
