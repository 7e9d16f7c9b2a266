"""Column expressions. All use built-in Spark functions and run in the JVM.

The most commonly used expressions are written as SQL strings, which need a single Py4J call rather than
one per operator.
"""
