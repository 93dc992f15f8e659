"""Text expressions: names, whitespace, search folding, shortening, file extensions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslens.schema import IMAGE_EXTENSIONS

# Collation used wherever names, emails and codes compare the way the service's
# database does: ignoring case, accents and trailing spaces.
LOOSE = "UNICODE_CI_AI_RTRIM"

def _plain_letters() -> dict[str, str]:
    """Every accented letter of the Latin alphabet, in lower case, with its plain form."""
    parts = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0xC0, 0x1F00)) if c == c.lower()}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and p[0].isascii()}


# Used to fold text for wildcard search (LIKE cannot run on an accent-insensitive
# collation).  Accents that stand alone have no plain form and go.
_ACCENTED = _plain_letters()
_ACCENTS = "".join(map(chr, range(0x300, 0x370)))
_FOLD_TABLE = str.maketrans("".join(_ACCENTED), "".join(_ACCENTED.values()), _ACCENTS)


def loose(c: Column | str) -> Column:
    """``c`` under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(F.col(c) if isinstance(c, str) else c, LOOSE)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL (as SQL ``CONCAT``)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Strip whitespace, and NULL when nothing is left."""
    stripped = strip_ws(c)
    return F.when(F.length(stripped) > 0, stripped)


def fold(c: Column) -> Column:
    """Lower case without accents, for wildcard search."""
    return F.translate(F.lower(c), "".join(_ACCENTED) + _ACCENTS, "".join(_ACCENTED.values()))


def fold_text(text: str) -> str:
    """Python twin of :func:`fold` for search parameters."""
    return text.lower().translate(_FOLD_TABLE)


def contains_pattern(text: str) -> str:
    """LIKE pattern finding ``text`` anywhere; ``%`` and ``_`` in it stay wildcards."""
    return "%" + fold_text(text).replace("\\", "\\\\") + "%"


def shorten(c: Column, n: int) -> Column:
    """Display form of long text.

    Text of at most ``n + 5`` characters stays as it is; longer text is cut to
    ``n - 3`` characters, then back to its last space when it has one, and
    gets ``...``.
    """
    cut = F.substring(c, 1, n - 3)
    back = F.when(F.instr(cut, " ") > 0,
                  F.regexp_extract(cut, r"^([\s\S]*) ", 1)).otherwise(cut)
    return F.when(F.length(c) <= n + 5, c).otherwise(F.concat(back, F.lit("...")))


def dash_if_blank(c: Column) -> Column:
    """``-`` for NULL or empty text."""
    return F.when(c.isNull() | (c == ""), F.lit("-")).otherwise(c)


def image_extension(file_name: Column) -> Column:
    """Lower-cased text after the last dot when it is an accepted image extension, else NULL."""
    ext = F.lower(F.substring_index(file_name, ".", -1))
    return F.when((F.instr(file_name, ".") > 0) & ext.isin(*IMAGE_EXTENSIONS), ext)


def stored_file_name(prefix: str, owner_id: Column, seq: Column, ext: Column) -> Column:
    """Stored upload name: prefix, owner id, ``_``, twelve hex digits, ``.``, extension.

    The hex digits come from a hash of the command's sequence number, so a
    rerun of the same command stores the same name.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(prefix), seq.cast("string")), 256), 1, 12)
    return F.concat(F.lit(prefix), owner_id.cast("string"), F.lit("_"), digits, F.lit("."), ext)
