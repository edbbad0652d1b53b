"""File names offered by directory listing pages, extracted with patterns.

A listing page is HTML.  Anchors are `a` elements in any letter case; the
`href` value may be double-quoted, single-quoted or unquoted.  Comments and
script elements are removed first so anchors inside them never count.  The
attribute scan consumes every preceding attribute whole, quoted values
included, so text such as `title="x href=y"` is never read as an href.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML comments and script elements with their content, whichever begins first:
# a comment mark inside a script is no comment, and the other way round.
# Unterminated ones run to the end of the page.
IGNORED_PATTERN = r"(?is)<!--.*?(?:-->|$)|<script(?:\s[^>]*)?>.*?(?:</script\s*>|$)"
# One attribute that is not the href: a name, optionally `=` and a value.
_OTHER_ATTR = r"""\s+[^\s=>/"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?"""
# An `a` start tag up to and including its href value (group 1, with quotes).
ANCHOR_HREF_PATTERN = (
    r"(?i)<a(?:" + _OTHER_ATTR + r""")*?\s+href\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*)"""
)
# Navigation names that look like files but are not: the current and parent folder.
NAVIGATION_NAMES = [".", ".."]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_comments_and_scripts(html) -> Column:
    return F.regexp_replace(_col(html), IGNORED_PATTERN, "")


def href_values(html) -> Column:
    """array<string>: the decoded href of every counted anchor, in page order."""
    raw = F.regexp_extract_all(strip_comments_and_scripts(html),
                               F.lit(ANCHOR_HREF_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(v: Column) -> Column:
    """Drop the surrounding quotes of a quoted value and decode `&amp;`."""
    quoted = v.startswith('"') | v.startswith("'")
    unq = F.when(quoted, F.substring(v, F.lit(2), F.length(v) - 2)).otherwise(v)
    return F.replace(unq, F.lit("&amp;"), F.lit("&"))


def name_from_href(href) -> Column:
    """Text after the last '/', then cut before the first '?'."""
    last = F.substring_index(_col(href), "/", -1)
    return F.substring_index(last, "?", 1)


def is_file_name(name) -> Column:
    n = _col(name)
    return (n != "") & n.contains(".") & ~n.isin(*NAVIGATION_NAMES)


def listed_names(html) -> Column:
    """array<string>: distinct qualifying file names of a page (order of first use)."""
    names = F.transform(href_values(html), name_from_href)
    return F.array_distinct(F.filter(names, is_file_name))
