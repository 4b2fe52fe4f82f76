"""Java regular expressions as Spark predicates.

Patterns are matched with ``rlike``: Java's dialect, unanchored, case-sensitive
unless the pattern says ``(?i)``; ``.`` does not match a line break unless it
says ``(?s)``. A null subject never matches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A leading ".*" followed by a letter, digit or double quote.
_LEADING_ANY = re.compile(r'^\.\*(?=[A-Za-z0-9"])')


def simplify_pattern(pattern: str) -> str:
    """Drop a leading ``.*`` that cannot change an unanchored search.

    ``.*X`` finds a match exactly where ``X`` does, because ``.*`` may match
    nothing, but it makes the engine retry from every position of a long
    non-matching line. Only the plain form followed by a letter, digit or
    double quote is rewritten, so quantified forms such as ``.*+`` stay.
    """
    return _LEADING_ANY.sub("", pattern)


def contains_match(column: Column | str, pattern: str) -> Column:
    """True where the text holds a match of the Java pattern; null never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(simplify_pattern(pattern))


def validate_patterns(spark: SparkSession, *patterns: str | None) -> None:
    """Raise ``ValueError`` for any pattern that Java cannot compile.

    The check runs the JVM's own compiler on a one-row relation, so a bad
    pattern fails before any record is read rather than inside tasks.
    """
    given = [p for p in patterns if p is not None]
    if not given:
        return
    row = spark.createDataFrame([tuple(given)], [f"p{i}" for i in range(len(given))]).select(
        *[
            F.expr(f"try_reflect('java.util.regex.Pattern', 'compile', p{i}) IS NOT NULL")
            for i in range(len(given))
        ]
    ).first()
    bad = [p for p, ok in zip(given, row) if not ok]
    if bad:
        raise ValueError(f"malformed regular expression: {bad[0]!r}")


def is_valid_java_pattern(column: Column | str) -> Column:
    """Per row: whether the text compiles as a Java pattern (null for null)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), col).isNotNull()
    )


#: Characters that mean themselves after a backslash.
_ESCAPED = re.compile(r"[^A-Za-z0-9]")
#: What may follow an item: it can then occur more than once, or not at all.
_REPEAT = re.compile(r"([*+?]|\{\d+(,\d*)?\})[+?]?")


def _group_end(pattern: str, start: int) -> int | None:
    """Where the group or character class that opens at ``start`` ends; ``None`` where that takes more than counting brackets."""
    depth, inside, i = 0, False, start
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            if pattern[i + 1 : i + 2] in ("Q", "E"):
                return None
            i += 1
        elif inside:
            if c == "[" or c == "&":
                return None  # classes within classes
            inside = c != "]" or pattern[i - 1] in "[^"
        elif c == "[":
            inside = True
        elif c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
        if not inside and depth == 0:
            return i + 1
        i += 1
    return None


def fixed_texts(pattern: str) -> list[str]:
    """Texts that every match of a Java pattern contains, upper and lower case of A to Z aside.

    Only what stands outside of groups and alternatives counts. The list is
    empty for patterns without such text and for those with rarer syntax, so a
    search that looks these texts up first must then look at everything.
    """
    flags = re.match(r"\(\?([ims]+)\)", pattern)
    i = flags.end() if flags else 0
    found, text = [], ""
    while i < len(pattern):
        c, item = pattern[i], ""
        if c == "|" or pattern.startswith("(?", i) and not re.match(r"\(\?(:|=|!|<=|<!)", pattern[i:]):
            return []
        if c == "\\":
            if i + 1 == len(pattern) or pattern[i + 1] in "QEcux0NpPkX":
                return []
            item = pattern[i + 1] if _ESCAPED.match(pattern[i + 1]) else ""
            i += 2
        elif c in "([":
            end = _group_end(pattern, i)
            if end is None:
                return []
            i = end
        else:
            item = "" if c in ".^$" else c
            i += 1
        repeat = _REPEAT.match(pattern, i)
        if repeat:
            i = repeat.end()
            once = repeat[0][0] == "+"
            found.append(text + (item if once else ""))
            text = ""
        elif item:
            text += item
        else:
            found.append(text)
            text = ""
    return [t for t in [*found, text] if t and "�" not in t]
