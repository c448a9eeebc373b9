"""Normalisation of self-reported user profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid age band codes: 1 (<18), 18, 25, 35, 45, 50, 56 (56+).
AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)
# Valid occupation codes run from 0 (other) to 20 (writer).
OCCUPATION_MIN, OCCUPATION_MAX = 0, 20
# Five-digit postal code, optionally followed by a ZIP+4 extension.
_ZIP = r"\A[0-9]{5}(?:-[0-9]{4})?\z"


def gender(col: str = "gender") -> Column:
    g = F.upper(F.trim(F.col(col)))
    return F.when(g.isin("M", "F"), g)


def age_band(col: str = "age") -> Column:
    a = F.col(col)
    return F.when(a.isin(*AGE_BANDS), a).cast("int")


def occupation(col: str = "occupation") -> Column:
    o = F.col(col)
    return F.when(o.between(OCCUPATION_MIN, OCCUPATION_MAX), o).cast("int")


def zip5(col: str = "zip") -> Column:
    z = F.trim(F.col(col))
    return F.when(z.rlike(_ZIP), z.substr(1, 5))


def normalised_profile_columns() -> list[Column]:
    """gender, age_band, occupation, zip5 and bad_fields of a users row."""
    g, a, o, z = gender(), age_band(), occupation(), zip5()
    flags = F.array(
        F.when(g.isNull(), F.lit("gender")),
        F.when(a.isNull(), F.lit("age")),
        F.when(o.isNull(), F.lit("occupation")),
        F.when(z.isNull(), F.lit("zip")),
    )
    return [
        g.alias("gender"),
        a.alias("age_band"),
        o.alias("occupation"),
        z.alias("zip5"),
        F.filter(flags, lambda x: x.isNotNull()).alias("bad_fields"),
    ]
