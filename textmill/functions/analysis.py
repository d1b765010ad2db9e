"""Text analysers as Column functions.

``default`` is a markup-aware tokeniser for wiki page records: it blanks out
simple tags and the ``[[Category:`` prefix, lower-cases each character on its
own, and extracts e-mail addresses, numbers, words with apostrophes, company
names, hosts and acronyms, plain words, and single CJK characters, in that
order of preference.  ``stem`` applies Porter's stemmer to every default
token, ``stop`` drops English stop words, and ``stemStop`` stems first and then
drops stop words.  All run JVM-side except the stemmer, which is an
Arrow UDF that stems each distinct token of a batch once.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.functions import porter as _porter

# Ship the stemmer and this module's UDF by value, so Python workers need not
# import the package.
cloudpickle.register_pickle_by_value(_porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Character classes of the default analyser.
_L = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{1FFF}\x{AC00}-\x{D7AF}"
_W = _L + "0-9"
_P = r"_/.,\-"
_N = f"[{_L}]*[0-9][{_W}]*"
_CJ = r"\x{3040}-\x{318F}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"

# Markup blanked out before tokenising: simple tags and category-link prefixes.
MARKUP_PATTERN = r"</?[A-Za-z0-9]+>|\[\[:?Category:"


def _token_pattern(keep: str = "") -> str:
    """Token alternatives, first matching one wins: e-mail, number, apostrophe, company, host or
    acronym, word, one CJK character.  ``keep`` follows every repeated group."""
    return "|".join(
        [
            f"[{_W}]+(?:[._-][{_W}]+)*{keep}@[{_W}]+(?:[.-][{_W}]+)+{keep}",
            f"(?:[{_W}]+[{_P}]{_N}|{_N}[{_P}][{_W}]+)(?:[{_P}]{_N})*{keep}",
            f"[{_L}]+(?:'[{_L}]+)+{keep}",
            f"[{_L}]+[&@][{_L}]+",
            f"[{_W}]+(?:\\.[{_W}]+)+{keep}",
            f"[{_W}]+",
            f"[{_CJ}]",
        ]
    )


# The portable form, for engines without possessive repeats.
TOKEN_PATTERN = _token_pattern()
# The form for Java's matcher, which finds the same tokens.  The matcher recurses once per repeat of a group unless
# the group never gives back; long dotted strings would overflow its stack.  Most tokens are plain words, known by
# what follows them: only a joining character with a letter or digit behind it can make a word part of a longer
# token.  So these are taken first, and the other alternatives are tried only where a token can begin.
_JAVA_TOKEN_PATTERN = f"[a-z0-9]++[{_W}]*+(?![{_P}'&@][{_W}])|(?=[{_W}{_CJ}])(?:{_token_pattern('+')})"

# English stop words removed by the stop analysers (33 words).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there "
    "these they this to was will with"
).split()

ANALYSERS = ("default", "stem", "stop", "stemStop")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_chars(text: Column | str) -> Column:
    """Lower-case each character on its own (no two-character or final-sigma forms)."""
    for capital, small in ("İi", "Σσ"):
        text = F.replace(_col(text), F.lit(capital), F.lit(small))
    return F.lower(text)


def default_tokens(text: Column | str) -> Column:
    """Tokens of the default analyser, in order with repeats."""
    cleaned = F.regexp_replace(_col(text), MARKUP_PATTERN, " ")
    return F.regexp_extract_all(lower_chars(cleaned), F.lit(_JAVA_TOKEN_PATTERN), 0)


def pattern_tokens(text: Column | str, pattern: str, lower: bool = True) -> Column:
    """Every non-empty match of ``pattern``, optionally after lower-casing."""
    t = lower_chars(text) if lower else _col(text)
    return F.filter(F.regexp_extract_all(t, F.lit(pattern), 0), lambda x: F.length(x) > 0)


def drop_stop_words(tokens: Column | str, stop_words=STOP_WORDS) -> Column:
    """The tokens that are not stop words, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: ~t.isin(list(stop_words)))


@F.arrow_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pa.Array) -> pa.Array:
    """Porter stem of every token of an array column (Arrow batches, each distinct token once)."""
    return _porter.stem_list_array(tokens)


def analyse(text: Column | str, analyser: str = "default") -> Column:
    """Tokens of ``text`` under one of the four named analysers."""
    if analyser not in ANALYSERS:
        raise ValueError(f"unknown analyser {analyser!r}; expected one of {ANALYSERS}")
    tokens = default_tokens(text)
    if analyser in ("stem", "stemStop"):
        tokens = stem_tokens(tokens)
    if analyser in ("stop", "stemStop"):
        tokens = drop_stop_words(tokens)
    return tokens


def derive(default: Column | str, analyser: str) -> Column:
    """Tokens of an analyser derived from already computed default tokens."""
    tokens = _col(default)
    if analyser in ("stem", "stemStop"):
        tokens = stem_tokens(tokens)
    if analyser in ("stop", "stemStop"):
        tokens = drop_stop_words(tokens)
    return tokens
