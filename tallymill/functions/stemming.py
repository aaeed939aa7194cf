"""The Porter stemmer, as published in "An algorithm for suffix stripping" (Program 14(3), 1980)."""

import re

# Suffix rules for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_ENDINGS = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()
FINAL_SUFFIXES = dict.fromkeys(FINAL_ENDINGS, "")


def _consonant_vowel_pattern(word: str) -> str:
    """Map vowels to 'v' and all other characters to 'c'; y counts as a vowel after a consonant."""
    pattern: list[str] = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the stem's measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    stem = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(stem) < min_measure
        or (suffix == "ion" and stem[-1] not in "st")
    ):
        return word
    return stem + rules[suffix]


def _strip_tense_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    stem = re.sub(r"(ed|ing)\Z", "", word)
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem[-2:] == stem[-1] * 2 and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if stem.endswith(("at", "bl", "iz")) or _is_short(stem) else stem


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters are returned unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_tense_suffix(_replace_suffix(word, PLURALS, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVED_SUFFIXES, 1),
        (FINAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, rules, min_measure)
    if word.endswith("e") and _measure(word[:-1]) >= 1 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
