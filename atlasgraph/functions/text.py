"""Column expressions for address text and relationship labels.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels given to relationships between two different-typed register nodes
# and to registry company officials.
OWN_CONTROL = "own/control"
OWNER_CONTROL = "owner/control"
SAME = "same"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_parts(text, plain: bool = False) -> Column:
    """The comma-separated parts of ``text`` as the matching tiers see them.

    By default this reproduces the load's tokenizer exactly:

    * NULL gives one NULL part;
    * a text without a comma gives itself and, when it has two or more
      characters, also itself without its first character
      (``Paris`` gives ``Paris`` and ``aris``);
    * otherwise the pieces between commas, with leading empty pieces kept and
      one empty last piece dropped when the text ends with a comma.

    With ``plain=True`` the parts are only the pieces between commas.
    Parts are not trimmed here; see ``address_parts``.
    """
    s = _c(text)
    pieces = F.split(s, ",", -1)
    if plain:
        return F.when(s.isNull(), F.array(F.lit(None).cast("string"))).otherwise(pieces)
    return (
        F.when(s.isNull(), F.array(F.lit(None).cast("string")))
        .when(~s.contains(","),
              F.when(F.length(s) >= 2, F.array(s, F.substr(s, F.lit(2))))
              .otherwise(F.array(s)))
        .when(s.endswith(","), F.slice(pieces, 1, F.size(pieces) - 1))
        .otherwise(pieces)
    )


def address_parts(text, plain: bool = False) -> Column:
    """``split_parts`` with each part trimmed of spaces (tabs stay)."""
    return F.transform(split_parts(text, plain), lambda p: F.trim(p))


def words_to_commas(text) -> Column:
    """Every space turned into a comma, so words split like comma pieces."""
    return F.replace(_c(text), F.lit(" "), F.lit(","))


def first_word(name) -> Column:
    """The name up to its first space or comma (the whole name if neither)."""
    return F.split_part(words_to_commas(name), F.lit(","), F.lit(1))


def compose_address(*parts, skip_nulls: bool = False) -> Column:
    """Join address parts with ``', '``.

    By default any NULL part makes the whole address NULL. With
    ``skip_nulls`` the non-NULL parts are joined and the result is NULL only
    when every part is NULL.
    """
    cols = [_c(p) for p in parts]
    if not skip_nulls:
        joined = []
        for i, c in enumerate(cols):
            if i:
                joined.append(F.lit(", "))
            joined.append(c)
        return F.concat(*joined)
    all_null = None
    for c in cols:
        all_null = c.isNull() if all_null is None else (all_null & c.isNull())
    return F.when(all_null, F.lit(None).cast("string")).otherwise(F.concat_ws(", ", *cols))


def normalize_rel_type(label) -> Column:
    """Warehouse label of a raw leaked-feed relationship label.

    ``same`` when the label contains ``same`` or ``similar`` (case-sensitive),
    otherwise the label with every ``_of`` removed; NULL stays NULL.
    """
    s = _c(label)
    return (F.when(s.contains("same") | s.contains("similar"), F.lit(SAME))
            .otherwise(F.replace(s, F.lit("_of"), F.lit(""))))


def ownership_label(subject_type, party_type) -> Column:
    """``own/control`` when the two node types differ, else ``other``."""
    return F.when(_c(subject_type) != _c(party_type), F.lit(OWN_CONTROL)).otherwise(F.lit("other"))


# --- LIKE-style containment -------------------------------------------------
# A gazetteer name is used inside the pattern '%' || name || '%': inside the
# name, '%' matches any run, '_' any one character, and a backslash makes the
# next character literal.

_SPECIAL = r"[%_\\]"


def has_wildcard(name) -> Column:
    """True when the name holds ``%``, ``_`` or a backslash."""
    return _c(name).rlike(_SPECIAL)


def like_pattern(name) -> Column:
    """A Spark LIKE pattern (escape ``\\``) for text containing ``name``.

    A backslash before an ordinary character only makes it literal, which
    Spark's LIKE rejects, so such escapes are dropped; escapes of ``%``,
    ``_`` and ``\\`` are kept.
    """
    normalized = F.regexp_replace(_c(name), r"\\([^%_\\])|(\\[%_\\])", "$1$2")
    return F.concat(F.lit("%"), normalized, F.lit("%"))


def literal_prefix(name) -> Column:
    """The part of the name before its first wildcard or escape.

    Any text that matches the pattern contains this prefix literally.
    """
    return F.regexp_extract(_c(name), r"^[^%_\\]*", 0)


MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()


def parse_feed_date(text: Column) -> Column:
    """The day that a date text of the leaked feed names: ``04-MAY-2009``,
    ``2009-05-04`` or ``5/4/2009`` (month first), in any letter case and with or
    without leading zeros. Null for impossible days and all other texts."""
    def found(pattern: str, order: tuple[int, int, int], month_name: bool = False) -> Column:
        def part(group: int) -> Column:
            return F.regexp_extract(text, pattern, group)

        year, month, day = (part(g) for g in order)
        if month_name:
            month = F.array_position(F.array(*map(F.lit, MONTHS)), F.upper(month)).cast("string")
        whole = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
        return F.when(F.regexp_like(text, F.lit(pattern)), whole.try_cast("date"))

    return F.coalesce(found(r"^0*(\d{1,2})-([A-Za-z]{3})-0*(\d{1,4})\z", (3, 2, 1), True),
                      found(r"^0*(\d{1,4})-0*(\d{1,2})-0*(\d{1,2})\z", (1, 2, 3)),
                      found(r"^0*(\d{1,2})/0*(\d{1,2})/0*(\d{1,4})\z", (3, 1, 2)))
