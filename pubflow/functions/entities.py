"""Character and entity references in XML text.

The dump uses XML's five predefined entities, decimal and hexadecimal
numeric references, and the named entities of the HTML 4 Latin-1 set,
which its DTD declares. Any other name is an unknown entity.

All work is done with Spark's string and array functions: the text is
split on ``&`` and each piece that begins with a reference is rewritten.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML's five predefined entities and the characters they stand for.
XML_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

# The HTML 4 Latin-1 entity set names exactly the code points U+00A0..U+00FF;
# the standard library holds the HTML 4 name of each of them.
LATIN1_ENTITIES = {html.entities.codepoint2name[cp]: cp for cp in range(0xA0, 0x100)}

# Placeholders for '<' and '>' coming from references, so that stripping
# inline tags after parsing can never remove escaped text.
LT_MARK = "\ue000"
GT_MARK = "\ue001"

# A reference at the start of a piece that followed '&'.
_REF = r"^(#[0-9]+|#x[0-9A-Fa-f]+|[A-Za-z_][A-Za-z0-9._-]*);"
_NAME_REF = r"&([A-Za-z_][A-Za-z0-9._-]*);"


def _map(d: dict) -> Column:
    pairs = []
    for k, v in sorted(d.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _known_names() -> Column:
    return F.array(*[F.lit(n) for n in sorted(set(XML_ENTITIES) | set(LATIN1_ENTITIES))])


def entity_names(text: Column) -> Column:
    """All names used in named references of ``text``."""
    return F.regexp_extract_all(text, F.lit(_NAME_REF), 1)


def has_unknown_entity(text: Column) -> Column:
    """True when ``text`` uses a named entity outside the known set."""
    known = _known_names()
    return F.exists(entity_names(text), lambda n: ~F.array_contains(known, n))


def _char_of_code(code: Column) -> Column:
    """The character with Unicode code point ``code`` (a bigint)."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _rewrite(text: Column, replace_ref) -> Column:
    pieces = F.split(text, "&", -1)

    def piece(p: Column, i: Column) -> Column:
        ref = F.regexp_extract(p, _REF, 1)
        rest = F.substring(p, F.length(ref) + 2, 1 << 30)
        return (
            F.when(i == 0, p)
            .when(ref != "", F.concat(replace_ref(ref), rest))
            .otherwise(F.concat(F.lit("&"), p))
        )

    return F.array_join(F.transform(pieces, piece), "")


def _code_of(ref: Column) -> Column:
    """Code point of a numeric reference body (``#252`` or ``#xFC``)."""
    is_hex = ref.startswith("#x")
    hex_digits = F.substring(ref, 3, 1 << 30)
    dec_digits = F.substring(ref, 2, 1 << 30)
    # More than 8 hex or 10 decimal digits can never name a Unicode character.
    code = (
        F.when(is_hex & (F.length(hex_digits) <= 8), F.conv(hex_digits, 16, 10).try_cast("bigint"))
        .when(~is_hex & (F.length(dec_digits) <= 10), dec_digits.try_cast("bigint"))
    )
    return F.when((code >= 0) & (code <= 0x10FFFF), code)


def decode_references(text: Column) -> Column:
    """``text`` with every reference replaced by its character, once.

    Null when some named reference is unknown. Markup is left as it is, and
    ``&amp;uuml;`` gives ``&uuml;``.
    """
    chars = _map({**XML_ENTITIES, **{n: chr(cp) for n, cp in LATIN1_ENTITIES.items()}})

    def replace(ref: Column) -> Column:
        # A numeric reference outside Unicode stays as written.
        numeric = F.coalesce(_char_of_code(_code_of(ref)), F.concat(F.lit("&"), ref, F.lit(";")))
        return F.when(ref.startswith("#"), numeric).otherwise(F.element_at(chars, ref))

    return F.when(~has_unknown_entity(text), _rewrite(text, replace))


def escape_cdata(text: Column) -> Column:
    """``text`` with each CDATA section as plain text whose markup characters are references."""
    big = F.lit(1 << 30)

    def piece(p: Column, i: Column) -> Column:
        end = F.instr(p, "]]>")
        inside = F.substring(p, F.lit(1), end - 1)
        for char, name in (("&", "amp"), ("<", "lt"), (">", "gt")):
            inside = F.replace(inside, F.lit(char), F.lit(f"&{name};"))
        return (
            F.when(i == 0, p)
            .when(end > 0, F.concat(inside, F.substring(p, end + 3, big)))
            .otherwise(F.concat(F.lit("<![CDATA["), p))
        )

    pieces = F.split(text, r"<!\[CDATA\[", -1)
    return F.when(text.contains("<![CDATA["), F.array_join(F.transform(pieces, piece), "")).otherwise(text)


def prepare_for_parser(text: Column) -> Column:
    """Rewrite references so Spark's XML parser can read ``text``.

    Latin-1 names become numeric references (the parser knows no DTD), every
    reference to '<' or '>' becomes a placeholder character, unknown names
    become U+FFFD (such records are rejected separately), and the other XML
    entities stay as they are.
    """
    codes = _map({n: f"#{cp};" for n, cp in LATIN1_ENTITIES.items()})
    marks = {"lt": f"#{ord(LT_MARK)};", "gt": f"#{ord(GT_MARK)};"}
    keep = {n: f"{n};" for n in ("amp", "quot", "apos")}
    named = _map({**keep, **marks})

    def replace(ref: Column) -> Column:
        code = _code_of(ref)
        numeric = (
            F.when(code == 60, F.lit(marks["lt"]))
            .when(code == 62, F.lit(marks["gt"]))
            .otherwise(F.concat(ref, F.lit(";")))
        )
        return F.concat(
            F.lit("&"),
            F.when(ref.startswith("#"), numeric)
            .otherwise(F.coalesce(F.element_at(named, ref), F.element_at(codes, ref), F.lit("#65533;"))),
        )

    return _rewrite(text, replace)


def restore_marks(text: Column) -> Column:
    """Turn the '<' and '>' placeholders back into the characters."""
    return F.translate(text, LT_MARK + GT_MARK, "<>")
