"""Number spelling and Python-compatible casts.

Spark spells doubles the Java way (``1.0E-5``, ``1.2345678E7``); run metadata is written by
Python, which spells the same values ``1e-05`` and ``12345678.0``.  Grouping keys, stored
parameter texts and run ids depend on the Python spelling, so it is rebuilt here from
Spark's text with plain string functions that stay inside generated code.
"""

from pyspark.sql import Column, functions as F

from runlake.functions.bind import let

_JAVA_SCI = r"^(-?)(\d)\.(\d+)E([+-]?\d+)$"

# Text accepted by Python's float(): optional sign, digits with an optional point, optional
# exponent, or the special names.  Java's parser is wider (``1d``, hex), so text is checked first.
_PY_FLOAT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_PY_INT_TEXT = r"^[+-]?\d+$"


def python_float_text(d: Column) -> Column:
    """Python's ``repr`` of a double: ``1.0``, ``0.0001``, ``1e-05``, ``12345678.0``, ``nan``."""
    d = d.cast("double")
    java = d.cast("string")
    # Java 17 sometimes prints 17 or 18 significant digits where fewer already read back;
    # Python prints the shortest text that reads back, so try 16 digits first.
    alt16, alt17 = F.format_string("%.15E", d), F.format_string("%.16E", d)
    java_digits = F.length(F.regexp_replace(F.regexp_replace(java, "E.*$|[-.]", ""), "^0+|0+$", ""))
    s = (F.when((java_digits >= 17) & (alt16.try_cast("double") == d), alt16)
         .when((java_digits >= 18) & (alt17.try_cast("double") == d), alt17).otherwise(java))
    parts = F.struct(
        s.alias("s"),
        F.regexp_extract(s, _JAVA_SCI, 1).alias("sign"),
        F.concat(F.regexp_extract(s, _JAVA_SCI, 2),
                 F.regexp_replace(F.regexp_extract(s, _JAVA_SCI, 3), "0+$", "")).alias("digits"),
        F.regexp_extract(s, _JAVA_SCI, 4).try_cast("int").alias("exp"),
    )
    return let(parts, _python_layout)


def _python_layout(p: Column) -> Column:
    """Lay out Java's scientific digits the way Python's repr does."""
    s, sign, digits, exp = p["s"], p["sign"], p["digits"], p["exp"]
    ndig = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big = F.when(
        ndig <= exp + 1, F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - ndig), F.lit(".0"))
    ).otherwise(F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, ndig)))
    mantissa = F.when(ndig == 1, digits).otherwise(
        F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), F.substr(digits, F.lit(2), ndig)))
    sci = F.concat(sign, mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exp).cast("string"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "NaN", F.lit("nan"))
        .when(s == "Infinity", F.lit("inf"))
        .when(s == "-Infinity", F.lit("-inf"))
        .when(exp.isNull(), s)
        .when((exp >= -4) & (exp < 0), small)
        .when((exp >= 0) & (exp < 16), big)
        .otherwise(sci)
    )


def json_float_text(d: Column) -> Column:
    """A double as a JSON number literal: Python spelling, with ``NaN`` and ``Infinity`` names."""
    py = python_float_text(d)
    return (
        F.when(py == "nan", F.lit("NaN"))
        .when(py == "inf", F.lit("Infinity"))
        .when(py == "-inf", F.lit("-Infinity"))
        .otherwise(py)
    )


def text_to_float(s: Column) -> Column:
    """Python's ``float(text)``: decimal or exponent text, ``nan``/``inf`` names; else NULL."""
    t = F.lower(F.trim(s))
    return (
        F.when(t.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(t.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(t.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .when(t.rlike(_PY_FLOAT_TEXT), t.try_cast("double"))
    )


def text_to_int(s: Column) -> Column:
    """Python's ``int(text)``: integral text only (``"2.7"`` gives NULL)."""
    t = F.trim(s)
    return F.when(t.rlike(_PY_INT_TEXT), t.try_cast("bigint"))
