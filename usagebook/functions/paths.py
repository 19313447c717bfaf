"""Dotted hierarchy paths, slugs and level-by-level path patterns.

A report node has a path such as ``apps.usage.cforg_o.space_api_prod.app_x``:
labels separated by dots, each label a slug. Paths are plain strings; these
helpers split them into labels on use and keep everything in JVM expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

UNASSIGNED_CUSTOMER = "ffffffff-ffff-ffff-ffff-ffffffffffff"


def slug(*parts: Column) -> Column:
    """Join parts with '_' after replacing every character outside [A-Za-z0-9_] by one '_'.

    Missing parts count as ''. Case is kept and runs of '_' are not collapsed.
    """
    joined = F.concat_ws("_", *[F.coalesce(p, F.lit("")) for p in parts])
    return F.regexp_replace(joined, r"[^A-Za-z0-9_]", "_")


def labels(path: Column) -> Column:
    return F.split(path, r"\.")


def label_count(path: Column) -> Column:
    return F.size(labels(path))


def label_at(path: Column, index: int) -> Column:
    """Label ``index`` counted from 0; null when the path is shorter."""
    return F.get(labels(path), index)


def label_range(path: Column, start: int, stop_from_end: int = 0) -> Column:
    """Labels ``start`` .. ``len - stop_from_end - 1`` joined by '.'; '' when empty."""
    arr = labels(path)
    length = F.greatest(F.size(arr) - F.lit(start + stop_from_end), F.lit(0))
    return F.array_join(F.slice(arr, start + 1, length), ".")


def is_at_or_below(path: Column, ancestor: Column) -> Column:
    """True when ``ancestor`` equals ``path`` or is a prefix of it on whole labels."""
    return (path == ancestor) | path.startswith(F.concat(ancestor, F.lit(".")))


# --------------------------------------------------------------------------
# Level patterns
# --------------------------------------------------------------------------


def _quote(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", text)


@dataclass(frozen=True)
class Level:
    """Matcher for one path label.

    * ``exact``: the label equals one of these texts.
    * ``words``: every word must be a whole '_'-separated word of the label,
      in any position.
    * ``prefix``: the label starts with one of these texts.
    * ``negate``: the label must *not* satisfy the condition above.
    * ``ignore_case``: compare case-insensitively.
    """

    exact: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    prefix: tuple[str, ...] = ()
    negate: bool = False
    ignore_case: bool = False

    def regex(self) -> str:
        any_label = r"[^.]+"
        conds = []
        if self.exact:
            conds.append("(?:" + "|".join(_quote(t) for t in self.exact) + r")(?=\.|$)")
        if self.prefix:
            conds.append("(?:" + "|".join(_quote(t) for t in self.prefix) + ")")
        for w in self.words:
            conds.append(r"[^.]*?(?<![^._])" + _quote(w) + r"(?![^._])")
        body = "".join(f"(?={c})" for c in conds)
        if self.negate and conds:
            body = "(?!" + "".join(f"(?={c})" for c in conds) + ")"
        if self.ignore_case:
            body = f"(?i:{body})" if body else body
        return body + any_label


@dataclass(frozen=True)
class AnyLevels:
    """Between ``at_least`` and ``at_most`` labels of any text (``None``: unbounded)."""

    at_least: int = 0
    at_most: int | None = None

    def regex(self) -> str:
        upper = "" if self.at_most is None else str(self.at_most)
        return r"(?:\.[^.]+){%d,%s}" % (self.at_least, upper)


@dataclass(frozen=True)
class PathPattern:
    """A whole-path pattern: a sequence of ``Level`` and ``AnyLevels`` items."""

    levels: tuple = field(default_factory=tuple)

    def regex(self) -> str:
        parts = []
        for lv in self.levels:
            if isinstance(lv, AnyLevels):
                parts.append(lv.regex())
            else:
                parts.append(r"\." + lv.regex())
        return "^" + "".join(parts) + "$"

    def literal_prefix(self) -> str:
        """Leading exact single-text levels, usable as a pushed-down prefix filter."""
        out = []
        for lv in self.levels:
            if isinstance(lv, Level) and len(lv.exact) == 1 and not (
                lv.words or lv.prefix or lv.negate or lv.ignore_case
            ):
                out.append(lv.exact[0])
            else:
                break
        # Only a mandatory further level guarantees a dot after the last label.
        rest = self.levels[len(out):]
        more = any(isinstance(lv, Level) or lv.at_least > 0 for lv in rest)
        return ".".join(out) + ("." if out and more else "")

    def matches(self, path: Column) -> Column:
        """Boolean column: the path fits the pattern; null paths never match."""
        cond = F.concat(F.lit("."), path).rlike(self.regex())
        prefix = self.literal_prefix()
        if prefix:
            cond = path.startswith(prefix) & cond
        return path.isNotNull() & F.coalesce(cond, F.lit(False))


def usage_scope(org_words: tuple[str, ...] = (), space_words: tuple[str, ...] = ()) -> PathPattern:
    """Org, space and at least one leaf level under ``apps.usage``.

    Label 2 must have the word ``cforg`` plus ``org_words``; label 3 the word
    ``space`` plus ``space_words``. Empty words add no condition.
    """
    org = tuple(w for w in ("cforg",) + tuple(org_words) if w)
    space = tuple(w for w in ("space",) + tuple(space_words) if w)
    return PathPattern((
        Level(exact=("apps",)),
        Level(exact=("usage",)),
        Level(words=org),
        Level(words=space),
        AnyLevels(at_least=1),
    ))


DEFAULT_SCOPE = usage_scope()


def rollup_levels(path: Column) -> dict[str, Column]:
    """Report levels of a node path (labels counted from 0).

    * ``l1``: label 2 (the org)
    * ``l2``: label 3 without its last '_' and what follows (the space family)
    * ``l3``: labels 3 to the second-to-last (the space)
    * ``l4``: labels 4 onward (the resource)

    Missing levels are ''.
    """
    l3_first = F.coalesce(label_at(path, 3), F.lit(""))
    return {
        "l1": F.coalesce(label_at(path, 2), F.lit("")),
        "l2": F.regexp_replace(l3_first, r"_[^_]*$", ""),
        "l3": label_range(path, 3, 1),
        "l4": label_range(path, 4, 0),
    }
