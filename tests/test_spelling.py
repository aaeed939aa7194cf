"""All misspelt texts in these tests are synthetic."""

import collections
import functools
import itertools
import re
import string

from tallymill.operators import spelling
from tallymill.plans import reviews
from tallymill.sources.inline import create_inline_dataframe
from tests.support import assert_rows, collect_rows, run_sql, get_sample_folder


def generate_single_edits(word, letters):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ["", *letters]
        for skip in (0, 1)
    }
    return edits | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}


def make_reference_corrector(frequencies, letters=string.ascii_lowercase):
    """Build a brute-force spelling corrector that searches up to edit distance 2.

    Edits are reversible, so two words are within two edits if they share a single-edit variant.
    """
    edit_index = collections.defaultdict(set)
    for word in filter(set(letters).issuperset, frequencies):
        for variant in generate_single_edits(word, letters):
            edit_index[variant].add(word)

    @functools.cache
    def correct(word):
        if word in frequencies or len(word) < 2:
            return word
        candidates = edit_index.get(word) or set().union(
            *(edit_index.get(edit, ()) for edit in generate_single_edits(word, letters))
        )
        return min(
            candidates,
            key=lambda candidate: (-frequencies[candidate], candidate),
            default=word,
        )

    return correct


def test_word_corrections_match_brute_force(spark):
    prefix = "abcabcabca"
    frequencies = {
        "abc": 5,
        "cabba": 5,
        "bacbac": 9,
        "ccccc": 0,
        prefix + "bcab": 1,
        "it's": 99,
    }
    short_words = [
        "".join(word)
        for length in range(2, 8)
        for word in itertools.product("abc", repeat=length)
    ]
    long_words = {
        e2
        for e1 in generate_single_edits(prefix + "bcab", "abc")
        for e2 in generate_single_edits(e1, "abc")
    }
    unknown = sorted({*short_words, *long_words} - set(frequencies))
    correct = make_reference_corrector(frequencies, "abc")
    result_df = spelling.find_corrections(
        create_inline_dataframe(spark, zip(unknown), "word string"),
        create_inline_dataframe(
            spark, frequencies.items(), "word string, frequency int"
        ),
    )
    assert_rows(
        result_df, [(word, correct(word)) for word in unknown if correct(word) != word]
    )


def test_corrects_only_out_of_vocabulary_words(spark, either_join):
    texts = ["Teh PEN, teh pne & a ÉQ7!", "pen pen pan", "", None, "z" * 100_000]
    df = create_inline_dataframe(spark, enumerate(texts), "id int, body string")
    result_df = spelling.correct_texts(
        df,
        "id",
        "body",
        create_inline_dataframe(spark, zip(["the", "pan"]), "word string"),
    )
    expected = [("the pen, the pen & a Éq7!", 3), *((text, 0) for text in texts[1:])]
    assert_rows(result_df, [(i, *row) for i, row in enumerate(expected)])


def test_review_corrections_match_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    texts = collect_rows(
        run_sql(folder, "SELECT review_id, review_text FROM product_reviews")
    )
    lowercased = [
        (review_id, text and text.encode().lower().decode())
        for review_id, text in texts
    ]
    counts = collections.Counter(
        word for _, text in lowercased for word in re.findall("[a-z]+", text or "")
    )
    lexicon = run_sql(
        folder, "FROM stop_words UNION SELECT unnest([token, lemma]) FROM word_lemmas"
    )["word"].to_pylist()
    frequent_words = [
        word
        for word, count in counts.items()
        if count >= max(3, counts.total() / 10_000)
    ]
    correct = make_reference_corrector(
        {word: counts[word] for word in lexicon + frequent_words}
    )
    expected = [
        (
            review_id,
            text and re.sub("[a-z]+", lambda match: correct(match[0]), text),
            sum(correct(word) != word for word in re.findall("[a-z]+", text or "")),
        )
        for review_id, text in lowercased
    ]
    assert sum(count for *_, count in expected) > 100
    assert_rows(reviews.review_spelling_job(spark, folder), expected)
