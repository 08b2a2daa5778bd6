"""Column builders (``Column -> Column``): lists, flags, time parts, bins, crosses.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""
