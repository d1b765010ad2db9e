"""Porter's suffix-stripping stemmer (Porter, *Program* 14(3), 1980).

This follows the algorithm as its author later published it: ``bli`` becomes
``ble`` and ``logi`` becomes ``log`` in step 2, and words of one or two
characters are left alone.  Only ``a e i o u`` (and ``y`` after a consonant)
are vowels; every other character, digits and non-ASCII letters included,
counts as a consonant.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")

# Step 2 and step 3 rules, (suffix, replacement), grouped by the letter the
# algorithm dispatches on; within a group the first matching suffix decides.
_STEP2 = {
    "a": (("ational", "ate"), ("tional", "tion")),
    "c": (("enci", "ence"), ("anci", "ance")),
    "e": (("izer", "ize"),),
    "l": (("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")),
    "o": (("ization", "ize"), ("ation", "ate"), ("ator", "ate")),
    "s": (("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")),
    "t": (("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")),
    "g": (("logi", "log"),),
}
_STEP3 = {
    "e": (("icate", "ic"), ("ative", ""), ("alize", "al")),
    "i": (("iciti", "ic"),),
    "l": (("ical", "ic"), ("ful", "")),
    "s": (("ness", ""),),
}
# Step 4 suffixes removed when the measure of the rest exceeds 1.
_STEP4 = {
    "a": ("al",),
    "c": ("ance", "ence"),
    "e": ("er",),
    "i": ("ic",),
    "l": ("able", "ible"),
    "n": ("ant", "ement", "ment", "ent"),
    "o": ("ion", "ou"),
    "s": ("ism",),
    "t": ("ate", "iti"),
    "u": ("ous",),
    "v": ("ive",),
    "z": ("ize",),
}


def _consonant_flags(w: str) -> list[bool]:
    flags: list[bool] = []
    for i, ch in enumerate(w):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(True if i == 0 else not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(cons: list[bool], end: int) -> int:
    """Number of vowel-consonant sequences in w[:end]."""
    m = 0
    prev_vowel = False
    for i in range(end):
        if cons[i]:
            if prev_vowel:
                m += 1
            prev_vowel = False
        else:
            prev_vowel = True
    return m


def _has_vowel(cons: list[bool], end: int) -> bool:
    return not all(cons[:end])


def _double_consonant(w: str, cons: list[bool], end: int) -> bool:
    return end >= 2 and w[end - 1] == w[end - 2] and cons[end - 1]


def _cvc(w: str, cons: list[bool], end: int) -> bool:
    """w[:end] ends consonant-vowel-consonant, the last not w, x or y."""
    return (
        end >= 3
        and cons[end - 1]
        and not cons[end - 2]
        and cons[end - 3]
        and w[end - 1] not in "wxy"
    )


def _step1ab(w: str) -> str:
    if w.endswith("s"):
        if w.endswith("sses"):
            w = w[:-2]
        elif w.endswith("ies"):
            w = w[:-2]
        elif len(w) < 2 or w[-2] != "s":
            w = w[:-1]
    if w.endswith("eed"):
        if _measure(_consonant_flags(w), len(w) - 3) > 0:
            w = w[:-1]
        return w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            cons = _consonant_flags(stem)
            if not _has_vowel(cons, len(stem)):
                return w
            w = stem
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            cons = _consonant_flags(w)
            if _double_consonant(w, cons, len(w)):
                return w if w[-1] in "lsz" else w[:-1]
            if _measure(cons, len(w)) == 1 and _cvc(w, cons, len(w)):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(_consonant_flags(w), len(w) - 1):
        return w[:-1] + "i"
    return w


def _replace_rules(w: str, table: dict, key_offset: int) -> str:
    if len(w) <= key_offset:
        return w
    for suffix, repl in table.get(w[-1 - key_offset], ()):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _measure(_consonant_flags(stem), len(stem)) > 0:
                return stem + repl
            return w
    return w


def _step4(w: str) -> str:
    if len(w) < 2:
        return w
    for suffix in _STEP4.get(w[-2], ()):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if suffix == "ion" and not (stem and stem[-1] in "st"):
                continue
            if _measure(_consonant_flags(stem), len(stem)) > 1:
                return stem
            return w
    return w


def _step5(w: str) -> str:
    cons = _consonant_flags(w)
    if w.endswith("e"):
        m = _measure(cons, len(w))
        if m > 1 or (m == 1 and not _cvc(w, cons, len(w) - 1)):
            w = w[:-1]
            cons = cons[:-1]
    if w.endswith("l") and _double_consonant(w, cons, len(w)) and _measure(cons, len(w)) > 1:
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """The Porter stem of one lower-case token."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _replace_rules(w, _STEP2, 1)
    w = _replace_rules(w, _STEP3, 0)
    w = _step4(w)
    w = _step5(w)
    return w


def stem_list_array(col):
    """Stem a pyarrow list<string> array, each distinct token once.

    The lists are flattened, dictionary-encoded, the dictionary is stemmed, and
    the stems are taken back into the original list offsets; null lists stay null.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    encoded = pc.dictionary_encode(pc.list_flatten(col))
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    stems = pa.array([stem(w) for w in encoded.dictionary.to_pylist()], type=pa.string())
    offsets = pc.subtract(col.offsets, col.offsets[0])
    return pa.ListArray.from_arrays(offsets, stems.take(encoded.indices), mask=col.is_null())
