"""Text, array, struct and map column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: ColumnOrName) -> Column:
    return F.lower(_c(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or whitespace-only text becomes NULL; other text stays untrimmed."""
    c = _c(c)
    return F.when(c.rlike(r"\S"), c)


#: Characters with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000]))


def plain_spelling(c: ColumnOrName) -> Column:
    """Text in Unicode form NFC and lower case, without white space at either end.

    Spark has no function for normal forms, so the text goes through Python in batches: pass distinct texts.
    """

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower().str.strip(WHITE_SPACE)

    return plain(_c(c))


def split_tokens(c: ColumnOrName, pattern: str = ASCII_WHITESPACE_RUN) -> Column:
    """Split at every match of ``pattern``, keeping empty pieces at either end."""
    return F.split(_c(c), pattern, -1)


_SEP = "\u0001"


def regex_rewrite(c: ColumnOrName, pattern: str, n: int) -> Column:
    """The line rewritten to the ``n`` capture groups of a whole-line ``pattern``,
    joined by a control character (the line itself when it does not match).

    Select it as a column of its own and pass it to :func:`groups_from_rewrite`,
    so that the pattern runs once per line.
    """
    return F.regexp_replace(_c(c), pattern, _SEP.join(f"${i + 1}" for i in range(n)))


def groups_from_rewrite(c: ColumnOrName, rewritten: ColumnOrName, pattern: str, n: int) -> Column:
    """The capture groups as an array of text, NULL when the line does not match.

    A line without the control character matched exactly when its rewrite
    holds one; lines that already contain it (and one-group patterns) are
    matched and cut out group by group.
    """
    c, rewritten = _c(c), _c(rewritten)
    per_group = F.when(c.rlike(pattern),
                       F.array(*[F.regexp_extract(c, pattern, i + 1) for i in range(n)]))
    if n < 2:
        return per_group
    plain = ~F.contains(c, F.lit(_SEP))
    return F.when(plain, F.when(F.contains(rewritten, F.lit(_SEP)), F.split(rewritten, _SEP, -1))
                  ).otherwise(per_group)


def regex_groups(c: ColumnOrName, pattern: str, n: int) -> Column:
    """The ``n`` capture groups of a whole-line ``pattern`` as an array of text,
    or NULL when the line does not match, as one expression. Prefer
    :func:`regex_fields`, which stages the rewrite so the pattern runs once."""
    return groups_from_rewrite(c, regex_rewrite(c, pattern, n), pattern, n)


def regex_fields(df: DataFrame, col: str, pattern: str, names: list[str], out: str) -> DataFrame:
    """Add struct column ``out`` holding the named capture groups of ``col``
    (all NULL when the line does not match)."""
    n = len(names)
    staged = (df.withColumn("_rewrite", regex_rewrite(col, pattern, n))
              .withColumn("_groups", groups_from_rewrite(col, "_rewrite", pattern, n)))
    return (staged.withColumn(out, F.struct(*[F.get(F.col("_groups"), i).alias(name)
                                              for i, name in enumerate(names)]))
            .drop("_rewrite", "_groups"))


def explode_array(c: ColumnOrName, keep_empty: bool = False) -> Column:
    return F.explode_outer(_c(c)) if keep_empty else F.explode(_c(c))


def nested_field(c: ColumnOrName, path: str) -> Column:
    """Struct field by dotted path; over an array of structs, the field of every element."""
    out = _c(c)
    for part in path.split("."):
        out = out.getField(part)
    return out


def map_value(c: ColumnOrName, key: str) -> Column:
    """Map lookup; a missing key gives NULL."""
    return F.try_element_at(_c(c), F.lit(key))


def array_to_text(c: ColumnOrName) -> Column:
    """An array of text as ``{a,b}``."""
    return F.concat(F.lit("{"), F.array_join(_c(c), ","), F.lit("}"))


def text_to_array(c: ColumnOrName) -> Column:
    """``{a,b}`` text back to an array; elements are taken unquoted."""
    inner = F.regexp_replace(F.trim(_c(c)), r"^\{|\}$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ",", -1))


def truncate(c: ColumnOrName, width: int) -> Column:
    """Keep at most ``width`` characters."""
    return F.substring(_c(c), 1, width)
