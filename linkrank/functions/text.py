"""String expressions with the exact semantics the crawl jobs rely on.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; only the rare strings that need character-level escaping
go through an array lambda.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim as the crawl tools do it: every character up to U+0020 (controls and
# space) is removed at both ends, not just blanks as Spark's trim does.
_EDGE_CONTROLS = "".join(map(chr, range(0x21)))

# A string that needs no escaping: no quote, backslash, control below U+0020 or
# anything above U+007F. Matching it whole takes a tenth of the time of a search for such a one.
_PLAIN = r"^[ !#-\[\]-\x7f]*+\z"


def java_trim(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.btrim(col, F.lit(_EDGE_CONTROLS))


def needs_escape(col: Column) -> Column:
    """True for the strings that :func:`escape_java` changes."""
    return ~col.rlike(_PLAIN)


def escape_java(col: Column) -> Column:
    """Backslash-escape a string the way link targets were escaped.

    Quote and backslash gain a backslash; backspace, tab, newline, form feed
    and carriage return become \\b \\t \\n \\f \\r; other code points below
    U+0020 or above U+007F become \\u plus four upper-case hex digits per
    UTF-16 unit (two escapes outside the basic plane). Everything else is
    unchanged. Strings without such characters skip the per-character path.
    """
    per_char = F.transform(
        F.regexp_extract_all(col, F.lit("(?s)."), 0),
        lambda ch: (
            F.when(ch == '"', F.lit('\\"'))
            .when(ch == "\\", F.lit("\\\\"))
            .when(ch == "\b", F.lit("\\b"))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\f", F.lit("\\f"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch.rlike(r"^[\x20-\x7f]$"), ch)
            .otherwise(
                F.regexp_replace(
                    F.hex(F.encode(ch, "UTF-16BE")), "(.{4})", "\\\\u$1"))
        ),
    )
    return F.when(needs_escape(col), F.array_join(per_char, "")) \
        .otherwise(col)


def http_page(url: Column) -> Column:
    """Pages that take part in ranking: the URL starts with 'http' exactly."""
    return url.startswith("http")


def url_host(url: Column) -> Column:
    """Host of an http or https URL with its port and user part; '' without one.

    Only the letters A to Z are lower-cased.
    """
    host = F.regexp_extract(url, "^(?i:https?)://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def rank_text(rank: Column) -> Column:
    """Shortest text that reads back to the same double ('Infinity' included)."""
    return rank.cast("string")
