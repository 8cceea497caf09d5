"""English Snowball (Porter2) stemmer.

Written from the published description of the Porter2 algorithm. The stemmer is a
pure per-word function; Spark applies it through the vectorized Arrow UDFs in
``spindex.functions.text`` so that each distinct word of a batch is stemmed once.

Regions R1 and R2 are kept as start offsets into the word: a suffix lies "in R1"
when it starts at or after the R1 offset.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouy")

# Endings that are undoubled at the end of step 1b.
DOUBLE_ENDINGS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

# Letters that may precede a deleted "li" in step 2.
LI_ENDINGS = frozenset("cdeghkmnrt")

# Prefixes whose R1 starts right after them instead of the usual place.
R1_PREFIXES = ("gener", "commun", "arsen")

# Whole words with a fixed stem: the exceptional forms of the algorithm and the
# words it leaves alone after step 1a, together with their inflections.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
    "inning": "inning", "innings": "inning", "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning", "herring": "herring",
    "herrings": "herring", "earring": "earring", "earrings": "earring",
    "proceed": "proceed", "proceeds": "proceed", "proceeded": "proceed",
    "proceeding": "proceed", "exceed": "exceed", "exceeds": "exceed",
    "exceeded": "exceed", "exceeding": "exceed", "succeed": "succeed",
    "succeeds": "succeed", "succeeded": "succeed", "succeeding": "succeed",
}

# Step 2: suffix -> replacement, tried longest first. "ogi" and "li" carry extra
# conditions checked in the step itself.
STEP2 = {
    "ization": "ize", "ational": "ate", "fulness": "ful", "ousness": "ous",
    "iveness": "ive", "tional": "tion", "biliti": "ble", "lessli": "less",
    "entli": "ent", "ation": "ate", "alism": "al", "aliti": "al", "ousli": "ous",
    "iviti": "ive", "fulli": "ful", "enci": "ence", "anci": "ance", "abli": "able",
    "izer": "ize", "ator": "ate", "alli": "al", "bli": "ble", "ogi": "og", "li": "",
}

# Step 3: suffix -> replacement; "ative" is deleted only when it lies in R2.
STEP3 = {
    "ational": "ate", "tional": "tion", "alize": "al", "icate": "ic", "iciti": "ic",
    "ative": "", "ical": "ic", "ness": "", "ful": "",
}

# Step 4: suffixes deleted when in R2; "ion" also needs a preceding s or t.
STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
    "iti", "ous", "ive", "ize", "ion", "al", "er", "ic",
)

STEP0 = ("'s'", "'s", "'")
STEP1A = ("sses", "ied", "ies", "us", "ss", "s")
STEP1B = ("eedly", "ingly", "edly", "eed", "ing", "ed")


def _longest(word: str, suffixes) -> str | None:
    return max((s for s in suffixes if word.endswith(s)), key=len, default=None)


def _after_vowel_consonant(word: str, start: int) -> int:
    """Offset just past the first non-vowel that follows a vowel, from start on."""
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _regions(word: str) -> tuple[int, int]:
    for prefix in R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    else:
        r1 = _after_vowel_consonant(word, 0)
    r2 = _after_vowel_consonant(word, r1)
    return r1, r2


def _has_vowel(part: str) -> bool:
    return any(ch in VOWELS for ch in part)


def _ends_short_syllable(word: str) -> bool:
    if len(word) >= 3:
        return (
            word[-1] not in VOWELS
            and word[-1] not in "wxY"
            and word[-2] in VOWELS
            and word[-3] not in VOWELS
        )
    return len(word) == 2 and word[0] in VOWELS and word[1] not in VOWELS


def _mark_consonant_y(word: str) -> str:
    chars = list(word)
    if chars and chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in VOWELS:
            chars[i] = "Y"
    return "".join(chars)


def _step1b(word: str, r1: int) -> str:
    suffix = _longest(word, STEP1B)
    if suffix is None:
        return word
    stem = word[: -len(suffix)]
    if suffix in ("eed", "eedly"):
        return stem + "ee" if len(stem) >= r1 else word
    if not _has_vowel(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(DOUBLE_ENDINGS):
        return stem[:-1]
    if r1 >= len(stem) and _ends_short_syllable(stem):
        return stem + "e"
    return stem


def _step2(word: str, r1: int) -> str:
    suffix = _longest(word, STEP2)
    if suffix is None or len(word) - len(suffix) < r1:
        return word
    stem = word[: -len(suffix)]
    if suffix == "ogi" and not stem.endswith("l"):
        return word
    if suffix == "li" and (not stem or stem[-1] not in LI_ENDINGS):
        return word
    return stem + STEP2[suffix]


def _step3(word: str, r1: int, r2: int) -> str:
    suffix = _longest(word, STEP3)
    if suffix is None or len(word) - len(suffix) < r1:
        return word
    if suffix == "ative" and len(word) - len(suffix) < r2:
        return word
    return word[: -len(suffix)] + STEP3[suffix]


def _step4(word: str, r2: int) -> str:
    suffix = _longest(word, STEP4)
    if suffix is None or len(word) - len(suffix) < r2:
        return word
    stem = word[: -len(suffix)]
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return word
    return stem


def _step5(word: str, r1: int, r2: int) -> str:
    last = len(word) - 1
    if word.endswith("l") and last >= r2 and word[:-1].endswith("l"):
        return word[:-1]
    if word.endswith("e"):
        if last >= r2:
            return word[:-1]
        if last >= r1 and not _ends_short_syllable(word[:-1]):
            return word[:-1]
    return word


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Porter2 stem of one lower-cased word. Words of up to two characters are kept."""
    word = word.lower()
    if len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    # Curly and reversed apostrophes count as the plain one.
    word = word.replace("’", "'").replace("‘", "'").replace("‛", "'")
    if word.startswith("'"):
        word = word[1:]
    word = _mark_consonant_y(word)
    r1, r2 = _regions(word)

    suffix = _longest(word, STEP0)
    if suffix:
        word = word[: -len(suffix)]

    suffix = _longest(word, STEP1A)
    if suffix == "sses":
        word = word[:-2]
    elif suffix in ("ied", "ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif suffix == "s" and _has_vowel(word[:-2]):
        word = word[:-1]

    word = _step1b(word, r1)

    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    word = _step2(word, r1)
    word = _step3(word, r1, r2)
    word = _step4(word, r2)
    word = _step5(word, r1, r2)
    return word.replace("Y", "y")
