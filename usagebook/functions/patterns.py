"""Path patterns as text, for callers who pass them in.

The dot-separated items of a pattern match the labels of a whole path in order:

* ``*`` matches any number of labels, whatever they are;
* a name matches one label, ``a|b`` either name, and ``!a|b`` any label but these;
* after a name, ``@`` ignores the case of ASCII letters, ``*`` lets the label go on, and ``%`` asks only
  that each ``_``-separated word of the name is a word of the label (or, with ``*``, begins one);
* ``{n}``, ``{n,m}``, ``{n,}`` or ``{,m}`` after an item makes it match so many labels in a row.

A pattern becomes one regular expression over the path, so matching stays inside Spark's own operators.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPEATED = re.compile(r"(.+?)(?:\{(?:(\d+)|(\d*),(\d*))\})?", re.DOTALL)


def _quoted(text: str) -> str:
    return re.sub(r"([^0-9A-Za-z_])", r"\\\1", text)


def _name(text: str) -> str:
    """What a label and the dot after it must look like to match one name."""
    name = text.rstrip("@*%")
    marks = text[len(name):]
    if not name:
        raise ValueError(f"a path pattern has marks without a name: {text!r}")
    more = "[^.]*" if "*" in marks else ""
    if "%" in marks:
        more = "[^._]*" if "*" in marks else ""
        words = "".join(rf"(?=(?:[^._]*_)*{_quoted(word)}{more}[_.])" for word in name.split("_") if word)
        found = words + r"[^.]+\."
    else:
        found = rf"{_quoted(name)}{more}\."
    return f"(?i:{found})" if "@" in marks else found


def pattern_regex(pattern: str) -> str:
    """The regular expression for a path whose every label is followed by a dot."""
    out = []
    for text in pattern.split("."):
        parts = _REPEATED.fullmatch(text)
        if parts is None:
            raise ValueError(f"a path pattern has an empty item: {pattern!r}")
        item, exact, least, most = parts.groups()
        if item == "*":
            label, often = r"[^.]+\.", "*"
        else:
            names = "|".join(_name(name) for name in item.removeprefix("!").split("|"))
            label, often = (rf"(?!{names})[^.]+\." if item.startswith("!") else f"(?:{names})"), ""
        if exact is not None:
            often = f"{{{exact}}}"
        elif least is not None:
            often = f"{{{least or 0},{most}}}"
        out.append(f"(?:{label}){often}")
    return "^" + "".join(out) + r"\z"


def matches_pattern(path: Column, pattern: str) -> Column:
    """Whether a path matches; a null path doesn't, and an empty one has no labels."""
    labels = F.when(path == "", path).otherwise(F.concat(path, F.lit(".")))
    return F.coalesce(labels.rlike(pattern_regex(pattern)), F.lit(False))
