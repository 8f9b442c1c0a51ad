"""Map each character to a single ASCII character, preserving its class, case and position."""

from __future__ import annotations

import unicodedata

import numpy as np

# Placeholders for letters in caseless scripts and for characters in no listed class.
CASELESS, OTHER = "\x1a", "\x7f"
COMBINING_ACCENTS = range(0x300, 0x370)
REPLACEMENTS_BY_CHARACTER = {
    "\x85": "\n",
    "−": "-",
    "„": '"',
    "‘": "'",
    "’": "'",
    "‚": "'",
}
# Unicode general categories for line breaks, spaces, format characters, dashes and quotation marks.
REPLACEMENTS_BY_CATEGORY = {
    "Zl": "\n",
    "Zp": "\n",
    "Zs": " ",
    "Cf": " ",
    "Pd": "-",
    "Pi": '"',
    "Pf": '"',
}


def transliterate_to_ascii(data: np.ndarray) -> np.ndarray:
    """Convert UTF-8 bytes to one ASCII byte per code point.

    For example, É becomes E, a no-break space becomes a space, and – becomes a hyphen.
    """
    non_ascii = data[data >= 0x80].tobytes().decode()
    if not non_ascii:
        return data
    folded = data[data & 0xC0 != 0x80]
    table = {
        ord(character): _transliterate_char(character) for character in set(non_ascii)
    }
    folded[folded >= 0x80] = np.frombuffer(
        non_ascii.translate(table).encode(), np.uint8
    )
    return folded


def _transliterate_char(character: str) -> str:
    category = unicodedata.category(character)
    base = unicodedata.normalize("NFKD", character)[0]
    if category in ("Ll", "Lu", "Lt") or ord(character) in COMBINING_ACCENTS:
        letter = base if base.isascii() and base.isalpha() else "x"
        return letter.upper() if category in ("Lu", "Lt") else letter.lower()
    if category[0] in "LM":
        return CASELESS
    if category == "Nd":
        return str(unicodedata.decimal(character))
    fallback = base if base.isascii() and not base.isalnum() else OTHER
    return REPLACEMENTS_BY_CHARACTER.get(character) or REPLACEMENTS_BY_CATEGORY.get(
        category, fallback
    )
