"""Column expressions for strict JSON parsing, timestamps, names and lap times.

The helpers take column names and build SQL strings, so each expression needs only one JVM
call. This matters because streaming jobs rebuild them for every micro-batch.
"""
