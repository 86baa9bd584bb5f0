"""Text expressions: how addresses are matched, cleaned and hashed, and how names become greetings.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of exported values: U+0009..U+000D, every Unicode space
# separator (Zs, which includes U+00A0), U+2028, U+2029 and U+FEFF.
EXPORT_WHITESPACE = r"[\x{0009}-\x{000D}\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_OUTER_WHITESPACE = rf"^{EXPORT_WHITESPACE}+|{EXPORT_WHITESPACE}+\z"

# A name is cut into maximal runs of letters or digits and runs of anything else.
_NAME_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _quote(literal: str) -> str:
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def like_as_regex(pattern: str, escape: str = "\\") -> str:
    """A Java regex that a string contains a match of exactly when it is SQL ``LIKE pattern``.

    ``%`` is any run of characters and ``_`` any one character (line breaks included); the
    escape character makes the next character literal. Leading and trailing ``%`` become an
    unanchored search, which avoids the backtracking of a whole-string match on long values.
    """
    tokens: list[str] = []
    literal = ""
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == escape and i + 1 < len(pattern):
            literal += pattern[i + 1]
            i += 2
            continue
        if ch in "%_":
            if literal:
                tokens.append(_quote(literal))
                literal = ""
            tokens.append(ch)
        else:
            literal += ch
        i += 1
    if literal:
        tokens.append(_quote(literal))
    if tokens and all(t == "%" for t in tokens):
        return "(?s)"
    start, end = 0, len(tokens)
    while tokens[start:end] and tokens[start] == "%":
        start += 1
    while tokens[start:end] and tokens[end - 1] == "%":
        end -= 1
    body = "".join(".*" if t == "%" else "." if t == "_" else t for t in tokens[start:end])
    head = "" if start > 0 else "\\A"
    tail = "" if end < len(tokens) else "\\z"
    return "(?s)" + head + body + tail


def matches_like(c: Column | str, pattern: str) -> Column:
    """``c LIKE pattern`` evaluated as a regex search (same result, no backtracking blow-up)."""
    return _col(c).rlike(like_as_regex(pattern))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(c: Column | str) -> Column:
    """Address used for matching and suppression: outer U+0020 spaces removed, lower-cased.

    Tabs and no-break spaces at the ends are kept; NULL stays NULL.
    """
    return F.lower(F.trim(_col(c)))


def valid_email(c: Column | str) -> Column:
    """The minimal shape the job accepts: not empty and containing '@'. NULL fails."""
    c = _col(c)
    return (c != F.lit("")) & c.contains("@")


def export_clean(c: Column | str, lower: bool = False) -> Column:
    """Export form of a value: every outer whitespace character removed, NULL as ''.

    With ``lower=True`` the value is also lower-cased, as addresses are.
    """
    cleaned = F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")
    if lower:
        cleaned = F.lower(cleaned)
    return F.coalesce(cleaned, F.lit(""))


def email_md5(c: Column | str) -> Column:
    """Lower-case hex MD5 of the export-cleaned, lower-cased address (UTF-8 bytes)."""
    return F.md5(export_clean(c, lower=True))


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter-or-digit run and lower-case the rest.

    Other characters are kept as they are, so 'ana-maría PÉREZ' gives 'Ana-María Pérez' and
    "o'higgins" gives "O'Higgins".
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_NAME_PIECES), F.lit(0))
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2)))),
        ).otherwise(p),
    )
    return F.array_join(fixed, "")


def greeting_name(c: Column | str) -> Column:
    """Greeting used in welcome mail: '' for '', NULL for NULL, else title case plus '; '."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit("")).otherwise(F.concat(title_case(c), F.lit("; ")))


def batch_token(token_date: Column | str, segment_name: Column | str) -> Column:
    """Hex MD5 of 'YYYY-MM-DD|<segment name>': the attribute that links endpoints to a segment."""
    return F.md5(F.concat(_col(token_date).cast("date").cast("string"), F.lit("|"), _col(segment_name)))
