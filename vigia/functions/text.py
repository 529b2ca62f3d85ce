"""Column expressions that normalise the text of raw notifications.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional '.' followed by digits; group 1 is the integer part.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Sex codes and their published labels, plus the label of anything else.
SEX_LABELS = {"M": "Masculino", "F": "Femenino"}
SEX_DEFAULT = "No especificado"

# Severity classes: the first substring found in the disease label wins.
SEVERITY_RULES = (
    ("SIN SIGNOS", "Sin signos de alarma"),
    ("CON SIGNOS", "Con signos de alarma"),
    ("GRAVE", "Grave"),
)
SEVERITY_DEFAULT = "Otro"
SEVERE_CLASS = "Grave"

# Age bands: exclusive upper bounds in years and their labels; the last label has no bound.
AGE_BOUNDS = (5, 12, 18, 30, 45, 60)
AGE_LABELS = ("0-4", "5-11", "12-17", "18-29", "30-44", "45-59", "60+")
AGE_MISSING = "Sin dato"

# Age units and the divisor that turns them into years; any other unit is taken as years.
AGE_UNIT_DIVISORS = {"M": 12.0, "D": 365.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Trim spaces (not tabs) at both ends and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def lenient_int(c: Column | str) -> Column:
    """Parse an integer leniently: ' 12 ', '12.7' and '12.' give 12.

    Anything that is not an optional sign, digits and an optional decimal part
    gives NULL, and so does a value that does not fit in 32 bits. The result
    does not depend on the session's ANSI setting. Numbers written plainly,
    nearly all of them, never reach the pattern.
    """
    text = F.trim(_col(c))
    plain = text.try_cast("int")
    return F.when(plain.cast("string") == text, plain).otherwise(F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("int"))


def decode(c: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Map exact codes to labels; anything else, NULL included, gives ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(default)


def classify(c: Column | str, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First rule whose substring occurs in ``c`` gives the label; NULL gives ``default``."""
    c = _col(c)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def band(c: Column | str, bounds: Sequence[float], labels: Sequence[str], missing: str) -> Column:
    """Label a number by exclusive upper bounds; the last label takes the rest."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs one label more than bounds")
    c = _col(c)
    expr = F.when(c.isNull(), missing)
    for bound, label in zip(bounds, labels):
        expr = expr.when(c < bound, label)
    return expr.otherwise(labels[-1])


def age_in_years(age: Column | str, unit: Column | str, divisors: dict[str, float] | None = None) -> Column:
    """Age in years from an age and its unit code; unknown or NULL units are years."""
    divisors = AGE_UNIT_DIVISORS if divisors is None else divisors
    age = _col(age).cast("double")
    unit = _col(unit)
    expr = None
    for code, div in divisors.items():
        expr = F.when(unit == code, age / div) if expr is None else expr.when(unit == code, age / div)
    return expr.otherwise(age)


def severe_flag(severity: Column | str) -> Column:
    """1 for the severe class, else 0."""
    return F.when(_col(severity) == SEVERE_CLASS, 1).otherwise(0)


def contains_replacement_char(*cols: Column | str) -> Column:
    """True when any column holds U+FFFD, the mark of text decoded with the wrong encoding."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(_col(c).contains("�"), F.lit(False))
    return cond
