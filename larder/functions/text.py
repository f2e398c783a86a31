"""Text cleaning expressions: trimming, title case, matching keys, normalization, tags."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units that make a "size phrase" inside a product name (fuzzy keys drop them).
SIZE_WORDS = [
    "g", "kg", "ml", "l", "oz", "lb", "count", "each", "ea", "piece", "pieces", "sheet", "sheets",
    "roll", "rolls", "tablet", "tablets", "capsule", "capsules", "pack", "packs", "tray", "tub",
    "jar", "bottle", "bag", "box", "can", "pouch",
]

# Weak words: sharing only these does not make two names the same product.
WEAK_WORDS = [
    "original", "originale", "traditionnel", "traditionnelle", "traditional", "classic", "classique",
    "premium", "select", "deluxe", "style", "nature", "naturel", "naturelle", "extra", "plus", "ultra",
    "super", "fine", "rich", "riche", "light", "léger", "old", "new", "nouveau", "nouvelle", "grand",
    "petit", "special", "spécial", "supreme", "suprême",
]

# Abbreviations expanded by text normalization, longest first.
ABBREVIATIONS = [
    ("unsweetened", "no sugar"),
    ("unsalted", "no salt"),
    ("unsw", "no sugar"),
    ("orig", "original"),
    ("w/o", "without"),
    ("org", "organic"),
    ("nat", "natural"),
    ("w/", "with"),
]

# Container words for the pack type tag: whole words, plus any word starting with "bottl".
PACK_WORDS = [
    "can", "cans", "bag", "box", "boxes", "pack", "tray", "tube", "jar", "tablet", "tablets",
    "capsule", "capsules", "piece", "pieces", "ea", "each", "count", "tin", "pouch", "carton", "tub",
    "brick", "jug",
]
# Plural or short forms mapped to the singular label.
PACK_LABELS = {
    "bottl": "bottle", "cans": "can", "boxes": "box", "tablets": "tablet", "capsules": "capsule",
    "pieces": "piece", "ea": "each",
}
# The first version's fourteen container words.
PACK_WORDS_V1 = [
    "bottle", "can", "bag", "box", "pack", "tray", "tube", "jar", "tub", "pouch", "carton", "tin",
    "brick", "jug",
]

# Precomposed accented letters that mark a French name (both cases are tested).
FRENCH_LETTERS = "éèêàùûîôç"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim white space (spaces of any kind, tabs, newlines) at both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(trim_ws(c) == "", F.lit(None)).otherwise(c)


def title_case(c) -> Column:
    """Uppercase each letter that starts the text or follows a non-letter; lowercase the rest.

    The lowercased text is cut into alternating runs of letters and non-letters,
    and each letter run gets its first character uppercased. The lambda sees only
    the run, so the input expression is evaluated once per row, not per character.
    """
    runs = F.regexp_extract_all(F.lower(col_(c)), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.array_join(cap, ""))


def clean_category(c) -> Column:
    """Trimmed, title-cased category; blank becomes null."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None)).otherwise(title_case(t))


def display_key(c) -> Column:
    return F.regexp_replace(trim_ws(c), " +", " ")


def exact_key(c) -> Column:
    k = F.regexp_replace(F.lower(col_(c)), r"(?U)[^a-z0-9\s]", "")
    return trim_ws(F.regexp_replace(k, r"(?U)\s+", " "))


_SIZE_PHRASE = r"\d+(?:[.,]\d+)?\s*(?:" + "|".join(SIZE_WORDS) + r")\b"


def fuzzy_key(name, brand) -> Column:
    """Lowercased name without a leading brand, size phrases or punctuation."""
    n = trim_ws(F.lower(col_(name)))
    b = trim_ws(F.lower(col_(brand)))
    rest = trim_ws(F.substring(n, F.length(b) + 1, 1 << 30))
    stripped = F.when(
        b.isNotNull() & n.startswith(b) & (F.length(rest) >= 3), rest
    ).otherwise(n)
    k = F.regexp_replace(stripped, "(?i)" + _SIZE_PHRASE, "")
    k = F.regexp_replace(k, r"(?U)[^\p{L}\p{N}_\s'-]", " ")
    return trim_ws(F.regexp_replace(k, r"(?U)\s+", " "))


def sorted_tokens(c) -> Column:
    """Tokens of a key sorted and joined by one space (the token-sort form)."""
    return F.array_join(F.array_sort(F.split(col_(c), " ")), " ")


def normalize_text(c) -> Column:
    """Lowercase, strip symbols, collapse spaces, expand abbreviations; empty gives null."""
    s = trim_ws(F.lower(col_(c)))
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s/\\.-]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    for short, full in ABBREVIATIONS:
        # A token is bounded by start, end or a space; "w/" may also run into a word.
        follow = r"(?=$| |\p{L})" if short == "w/" else r"(?=$| )"
        s = F.regexp_replace(s, r"(^| )" + short + follow, "$1" + full)
    s = trim_ws(F.regexp_replace(s, r"(?U)\s+", " "))
    return F.when(col_(c).isNull() | (col_(c) == ""), F.lit(None)).otherwise(
        F.when(s == "", F.lit(None)).otherwise(s)
    )


def language(c) -> Column:
    pattern = "[" + FRENCH_LETTERS + FRENCH_LETTERS.upper() + "]"
    return F.when(F.coalesce(col_(c).rlike(pattern), F.lit(False)), "fr").otherwise("en")


def pack_type(c) -> Column:
    """Leftmost container word (any 'bottl' word or a listed whole word), singular label."""
    pattern = r"(?i)\b(bottl\w*|(?:" + "|".join(PACK_WORDS) + r")\b)"
    m = F.lower(F.regexp_extract(col_(c), pattern, 1))
    m = F.when(m.startswith("bottl"), F.lit("bottl")).otherwise(m)
    label = F.coalesce(F.create_map(*[x for k, v in PACK_LABELS.items() for x in (F.lit(k), F.lit(v))])[m], m)
    return F.when(m == "", F.lit(None)).otherwise(label)


def pack_type_v1(c) -> Column:
    pattern = r"(?i)\b(" + "|".join(PACK_WORDS_V1) + r")\b"
    m = F.lower(F.regexp_extract(col_(c), pattern, 1))
    return F.when(m == "", F.lit(None)).otherwise(m)
