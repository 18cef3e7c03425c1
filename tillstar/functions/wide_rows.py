"""Keep Spark's generated code for wide rows within the JIT compilation limit.

The JVM runs methods over 8,000 bytes in the interpreter, at less than half the speed, and whole-stage
codegen puts all of a stage's expressions into one method. Parsing a full raw row exceeds that limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest

# Maximum number of columns that can be parsed in a single generated method.
MAX_NARROW_COLUMNS = 24


def force_codegen_split(value: Column) -> Column:
    """Return `value`, referenced twice so that subexpression elimination evaluates it once in a separate method."""
    return greatest(value, value)
