"""Reading JSON bodies that may be truncated or hold more than one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_body(text: Column | str, schema: T.StructType) -> Column:
    """The JSON object in ``text``, or null if the text is null, empty, truncated, no object, or
    goes on after it.

    The text is read as the only element of an array, because Spark's parser ignores what follows
    the first value. Repeated keys and bodies of any size are fine."""
    text = F.col(text) if isinstance(text, str) else text
    alone = F.when(text.rlike(r"\}\s*\z"), F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(alone, T.ArrayType(schema))
    # Wrapped once more, so that the parsed array is named, and the text parsed, only once.
    return F.get(F.flatten(F.filter(F.array(parsed), lambda found: F.size(found) == 1)), F.lit(0))
