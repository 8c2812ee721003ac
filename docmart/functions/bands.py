"""Age bands of affected persons.

Age arrives as free text. Bands are first-match-wins: text containing the
lower-case word ``mes`` (months) is the youngest band; text that is not made
only of ASCII digits, or overflows a 32-bit integer, is ``Sin completar``;
otherwise the value picks a band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.ids import as_col

INCOMPLETE = "Sin completar"
MONTHS_MARK = "mes"

# Adult scheme: (lowest age, highest age or None for open-ended, label).
ADULT_BANDS = (
    (0, 17, "Menor de 18"),
    (18, 25, "De 18 a 25"),
    (26, 50, "De 26 a 50"),
    (51, None, "Mayores a 51"),
)

# Child scheme, same layout.
CHILD_BANDS = (
    (0, 6, "Menor de 6"),
    (7, 12, "De 7 a 12"),
    (13, 18, "De 13 a 18"),
    (19, 25, "De 19 a 25"),
    (26, 50, "De 26 a 50"),
    (51, None, "Mayores a 51"),
)

ONLY_DIGITS = r"\A[0-9]+\z"


def age_band(c, bands=ADULT_BANDS) -> Column:
    """Band the age text ``c`` with ``bands``; the first band also takes month ages."""
    c = as_col(c)
    value = c.try_cast("int")
    expr = F.when(c.contains(MONTHS_MARK), F.lit(bands[0][2]))
    expr = expr.when(c.isNull() | ~c.rlike(ONLY_DIGITS) | value.isNull(), F.lit(INCOMPLETE))
    for low, high, label in bands:
        cond = value >= low if high is None else value.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(INCOMPLETE))


def child_age_band(c) -> Column:
    return age_band(c, CHILD_BANDS)
