"""Text clean-up expressions.

``strip_ws`` removes outer Unicode white space (``trim`` removes only spaces).
``title_case`` upper-cases the first letter of every run of letters and
lower-cases the rest, so ``t-shirt pro`` becomes ``T-Shirt Pro`` and
``o'neil 3rd`` becomes ``O'Neil 3Rd`` (``initcap`` would give ``T-shirt``).  What is
not a letter stays as it is.  Only one-to-one pairs of letters are used, so a second
pass changes nothing: ``ß``, whose capital is two letters, and ``µ``, whose capital
belongs to another letter, stay, and ``İ`` becomes ``i`` without a combining dot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character (tabs, no-break spaces).
_OUTER_WS = r"(?U)^\s+|\s+$"
# Alternating runs of letters and of non-letters; joined back they give the input.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# Stands before a letter that follows another character than a space or letter, as initcap knows only spaces.
_WORD_START = "\x01 "
_NOT_PLAIN = r"[^\x02-\x7F]"


def strip_ws(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _OUTER_WS, "")


def title_case(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    # ASCII texts need no look at single letters, which takes many times as long
    marked = F.regexp_replace(c, r"(?<=[^\p{Alpha} ])(?=\p{Alpha})", _WORD_START)
    return F.when(~c.rlike(_NOT_PLAIN), F.replace(F.initcap(marked), F.lit(_WORD_START), F.lit(""))).otherwise(_title_case_by_letter(c))


def _title_case_by_letter(c: Column) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)

    def cased_run(p: Column) -> Column:
        first = F.substring(p, 1, 1)
        capital = F.upper(first)
        rest = F.lower(F.translate(F.substring(p, 2, 1 << 30), "İ", "i"))
        paired = capital.rlike(r"^\p{L}$") & (F.lower(capital) == F.lower(first))
        # most runs start with an ASCII character, which a comparison tells apart much faster than a pattern
        ascii_letter = ((p >= "A") & (p < "[")) | ((p >= "a") & (p < "{"))
        return (
            F.when(ascii_letter, F.concat(capital, rest))
            .when(p < "\x80", p)
            .when(first.rlike(r"\p{L}"), F.concat(F.when(paired, capital).otherwise(first), rest))
            .otherwise(p)
        )

    cased = F.transform(pieces, cased_run)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
