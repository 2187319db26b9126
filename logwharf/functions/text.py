"""UTF-8 decoding and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD. Return null for null input."""
    return F.make_valid_utf8(data.cast("string"))


def tokens(line: Column) -> Column:
    """Split a line into tokens at every space.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty line yields one empty token,
    and a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, " ")
    )
