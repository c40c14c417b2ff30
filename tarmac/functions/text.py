"""Text key helpers."""

from pyspark.sql import Column, functions as F

# Java's String.trim strips every character from U+0000 up to and including the space.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_key(col: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_CONTROL_AND_SPACE))


def render_key(*cols: Column | str) -> Column:
    """Join key parts and values with bare commas: no quoting, escaping or trimming."""
    return F.concat_ws(",", *[F.col(c) if isinstance(c, str) else c for c in cols])
